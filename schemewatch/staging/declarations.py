"""Column declarations that map submitted headers to the typed columns of staging tables."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from schemewatch import datasets
from schemewatch.filings import SHEET_KEY
from schemewatch.functions.cells import (
    STAGED_NAME_LENGTH,
    cell_at,
    header_position,
    to_staged_names,
)
from schemewatch.functions.parsing import get_parser
from schemewatch.functions.text import snake_case
from schemewatch.operators.frames import constant_frame
from schemewatch.staging.form_headers import get_header_aliases


class DeclaredColumn(NamedTuple):
    name: str
    data_type: DataType
    headers: Sequence[str]


def is_envelope_column(name: str, data_type: DataType) -> bool:
    """Return whether a declared column is one of the envelope columns common to all tables."""
    return datasets.ENVELOPE_FIELDS.get(name) == data_type


@dataclass(frozen=True)
class Declarations:
    """Typed columns by table name. Cleaned and declared headers are matched after normalising with `header_key`.

    A declared header of exactly STAGED_NAME_LENGTH characters is treated as truncated and matched as a prefix.
    `exponents` allows scientific notation as stored by spreadsheets, such as 4.0000000000000001E-3. `column_names`
    derives the stored names of a sheet's columns, declared or not.
    """

    tables: Mapping[str, Sequence[DeclaredColumn]] = field(default_factory=dict)
    header_key: Callable[[Column], Column] = snake_case
    exponents: bool = False
    column_names: Callable[[str], Column] = to_staged_names

    @classmethod
    def of_datasets(
        cls,
        aliases: Mapping[str, Mapping[str, str]] | None = None,
        exponents: bool = False,
    ) -> "Declarations":
        """Declare all dataset fields, matching headers by field name or by `aliases` (keyed by dataset and field)."""

        def declare_columns(dataset: str) -> list[DeclaredColumn]:
            alias_map = (aliases or {}).get(dataset, {})
            fields = datasets.ENVELOPE_FIELDS | datasets.FIELDS[dataset]
            return [
                DeclaredColumn(name, dtype, [name, alias_map.get(name, name)])
                for name, dtype in fields.items()
            ]

        return cls(
            {
                datasets.SHEET_PREFIX + code: declare_columns(code)
                for code in datasets.FIELDS
            },
            exponents=exponents,
        )

    @classmethod
    def of_official_forms(cls, regulator: str = "regulator") -> "Declarations":
        """Declare all datasets using the regulator's official form headers, with scientific notation enabled."""
        return cls.of_datasets(get_header_aliases(regulator), exponents=True)

    def _with_keys(self, sheets: DataFrame) -> DataFrame:
        """Add each sheet's `header_keys`, plus `declared`: its table's columns and the header keys mapped to each."""
        declared = [
            (
                table,
                [
                    (column.name, column.data_type.typeName(), list(column.headers))
                    for column in columns
                ],
            )
            for table, columns in self.tables.items()
        ]
        headers = (
            header
            for _, columns in declared
            for *_, column_headers in columns
            for header in column_headers
        )
        truncated_headers = [
            header for header in headers if len(header) == STAGED_NAME_LENGTH
        ]

        def normalise_keys(column: Column) -> Column:
            return column.withField(
                "keys", F.array_distinct(F.transform(column["keys"], self.header_key))
            )

        def to_header_key(header: Column, staged_name: Column) -> Column:
            return self.header_key(
                F.when(staged_name.isin(truncated_headers), staged_name).otherwise(
                    header
                )
            )

        schema = "sheet_name string, declared array<struct<name:string,kind:string,keys:array<string>>>"
        lookup = constant_frame(sheets.sparkSession, declared, schema)
        lookup = lookup.withColumn("declared", F.transform("declared", normalise_keys))
        keyed = sheets.withColumn(
            "header_keys",
            F.zip_with("headers", to_staged_names("headers"), to_header_key),
        )
        return keyed.join(F.broadcast(lookup), "sheet_name", "left")

    def with_positions(self, sheets: DataFrame) -> DataFrame:
        """Add `declared`: each declared column's name, type (`kind`) and leftmost matching header position."""

        def resolve_position(column: Column) -> Column:
            positions = F.transform(
                column["keys"], lambda key: header_position("header_keys", key)
            )
            return column.withField(
                "position", F.array_min(F.array_remove(positions, 0))
            ).dropFields("keys")

        return (
            self._with_keys(sheets)
            .withColumn("declared", F.transform("declared", resolve_position))
            .drop("header_keys")
        )

    def undeclared(self, sheets: DataFrame) -> DataFrame:
        """Return cleaned headers that match no declared column, with sheet counts and first and last received times.

        Staging accepts any column but scoring reads only declared ones, so this surfaces schema drift in the forms.
        """
        keyed = self._with_keys(sheets).withColumn(
            "known", F.coalesce(F.flatten("declared.keys"), F.array())
        )
        unmatched = F.filter(
            "headers",
            lambda _, index: ~F.array_contains("known", F.get("header_keys", index)),
        )
        exploded = keyed.select(
            *SHEET_KEY,
            "sheet_name",
            "received_at",
            F.explode(F.array_distinct(unmatched)).alias("name"),
        )
        return exploded.groupBy(
            F.col("sheet_name").alias("table_name"), F.col("name").alias("column_name")
        ).agg(
            F.count("*").alias("sheets"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )

    def typed(self, df: DataFrame, keep: Sequence[Column | str]) -> DataFrame:
        """Parse cells and select `keep`, `unreadable`, the envelope and one struct of other declared columns per table.

        Cells are parsed in a single array transform. One expression per column would generate too much code for the
        JIT to compile.
        """
        types = {
            column.data_type.typeName(): column.data_type
            for table in self.tables.values()
            for column in table
        }
        if not types:
            return df.select(*keep)

        def parse_cell(column: Column) -> Column:
            cell = cell_at(column["position"])
            values = (
                F.when(
                    column["kind"] == type_name,
                    get_parser(data_type, self.exponents)(cell),
                ).alias(type_name)
                for type_name, data_type in types.items()
            )
            return F.struct(
                F.when(cell.isNotNull(), column["name"]).alias("filled"), *values
            )

        def is_parse_failure(value: Column) -> Column:
            return value["filled"].isNotNull() & ~F.array_max(
                F.array(*(value[type_name].isNotNull() for type_name in types))
            )

        def get_envelope_column(name: str, type_name: str) -> Column:
            return F.expr(
                f"get(converted, int(array_position(converted.filled, '{name}')) - 1).{type_name} AS {name}"
            )

        def build_table_struct(table: str) -> Iterator[Column]:
            columns = (
                column
                for column in enumerate(self.tables[table])
                if not is_envelope_column(*column[1][:2])
            )
            if fields := [
                f"converted[{index}].{dtype.typeName()} AS {name}"
                for index, (name, dtype, _) in columns
            ]:
                yield F.when(
                    F.col("table_name") == table, F.expr(f"struct({', '.join(fields)})")
                ).alias(table)

        df = df.withColumn("converted", F.transform("declared", parse_cell))
        unreadable = F.sort_array(
            F.filter("converted", is_parse_failure)["filled"]
        ).alias("unreadable")
        envelope_types = {
            name: data_type.typeName()
            for name, data_type in datasets.ENVELOPE_FIELDS.items()
        }
        envelope = (
            get_envelope_column(name, type_name)
            for name, type_name in envelope_types.items()
            if type_name in types
        )
        return df.select(
            *keep,
            unreadable,
            *envelope,
            *chain.from_iterable(map(build_table_struct, self.tables)),
        )
