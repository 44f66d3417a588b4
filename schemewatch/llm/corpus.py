"""Access to a corpus: a directory that stores the documents and their auxiliary tables as `<table>.parquet`."""

import os
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemewatch.llm.tokenizer_pair import TokenizerPair
from schemewatch.llm.vocabulary import Vocabulary

TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


@dataclass(frozen=True)
class Corpus:
    """Reader for the tables `documents` (doc_id, text, ...), `labels` (doc_id, quality, toxic),
    `benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def severity_ratings(self) -> DataFrame:
        return self.table("labels").select("doc_id", F.col("toxic").alias("grade"))

    def quality_ratings(self) -> DataFrame:
        """Derive a grade from the two labels: 0 is low quality, 1 is well-formed but toxic, 2 is fit for training."""
        grade = F.when(F.col("quality") == 0, 0).when(
            F.col("quality") > 0, 2 - (F.col("toxic") > 0).cast("int")
        )
        return self.table("labels").select("doc_id", grade.alias("grade"))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from TOKENIZER_FILE. The directory defaults to the TOKENIZER_DIR environment variable."""
    return Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def load_default_tokenizers(tokenizer_dir: str | None = None) -> TokenizerPair:
    """Load TOKENIZER_FILE and SENTENCEPIECE_MODEL_FILE from the same directory as `load_default_vocabulary`."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return TokenizerPair.from_files(
        Path(tokenizer_dir, TOKENIZER_FILE),
        Path(tokenizer_dir, SENTENCEPIECE_MODEL_FILE),
    )
