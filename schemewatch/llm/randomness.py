"""Statistical tests, as Spark expressions, for whether a token is an encoding of random bytes.

The null hypothesis is that characters are drawn uniformly from the smallest standard alphabet containing them. It is
checked with chi-squared tests between and within character classes (digits, uppercase, other), a runs test on the
classes, and a serial correlation test. Fisher's method combines the four p-values.
"""

import math
import string
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from schemewatch.llm.expressions import bind_once, total

_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[^0-9A-Z]")
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


class Encoding(NamedTuple):
    name: str
    pattern: str
    alphabet: str


# The first match is used. Base32 and base36 require a digit, otherwise any long word would match them.
ENCODINGS = (
    Encoding("hex", "[0-9a-f]+", "0123456789abcdef"),
    Encoding("hex", "[0-9A-F]+", "0123456789ABCDEF"),
    Encoding("base32", "(?=.*[2-7])[2-7A-Z]+", "234567" + string.ascii_uppercase),
    Encoding("base36", "(?=.*[0-9])[0-9a-z]+", string.digits + string.ascii_lowercase),
    Encoding("base36", "(?=.*[0-9])[0-9A-Z]+", string.digits + string.ascii_uppercase),
    Encoding("base62", "[0-9A-Za-z]+", _BASE62),
    Encoding("base64", ".+", _BASE62 + "+/"),
)


def _log_normal_tail(z: Column) -> Column:
    """Approximate log P(Z > z) per Börjesson and Sundberg (1979), accurate to 0.3% across the whole tail."""

    def approximate(x: Column) -> Column:
        log_tail = -x * x / 2 - F.log(
            math.sqrt(2 * math.pi) * (0.661 * F.abs(x) + 0.339 * F.sqrt(x * x + 5.51))
        )
        return F.when(x >= 0, log_tail).otherwise(F.log1p(-F.exp(log_tail)))

    return bind_once(z, approximate)


def _log_two_sided_p_value(z: Column) -> Column:
    """Return the two-sided log p-value. A null `z` (zero variance, as in a single-class token) gives p = 1."""
    return F.least(math.log(2) + _log_normal_tail(F.abs(z)), F.lit(0.0))


def _log_chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the log chi-squared tail probability with the Wilson-Hilferty (1931) cube-root transformation."""
    variance = 2 / (9 * dof)
    return _log_normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _class_counts(text: Column) -> Column:
    return F.array(
        *(F.regexp_count(text, F.lit(pattern)) for pattern in _CHARACTER_CLASSES)
    ).cast("array<double>")


def _uniformity_test(
    token: Column, alphabet: Column, n: Column, counts: Column
) -> Column:
    alphabet_size = F.length(alphabet)

    def sum_log_p_values(class_sizes: Column) -> Column:
        n_classes = F.size(F.array_remove(class_sizes, 0.0))
        terms = F.zip_with(
            counts,
            class_sizes,
            lambda count, size: count * count / F.greatest(size, F.lit(1.0)),
        )
        chi2_between = total(terms, lambda term: term) * alphabet_size / n - n
        sum_squares = total(
            F.split(alphabet, ""),
            lambda character: (n - F.length(F.replace(token, character))) ** 2,
        )
        chi2_within = sum_squares * alphabet_size / n - n - chi2_between
        return _log_chi_squared_tail(
            chi2_between, n_classes - 1
        ) + _log_chi_squared_tail(chi2_within, alphabet_size - n_classes)

    return bind_once(_class_counts(alphabet), sum_log_p_values)


def _runs(token: Column, n: Column, counts: Column) -> Column:
    """Return the log p-value of the multi-class Wald-Wolfowitz runs test, given the class counts."""
    n_runs = F.regexp_count(
        token, F.lit("|".join(f"{pattern}+" for pattern in _CHARACTER_CLASSES))
    )
    sum_squares = total(counts, lambda count: count**2)
    sum_cubes = total(counts, lambda count: count**3)
    variance = (
        sum_squares * (sum_squares + n * (n + 1)) - 2 * n * sum_cubes - n**3
    ) / (n * n * (n - 1))
    return _log_two_sided_p_value(
        F.when(variance > 0, (n_runs - (n + 1 - sum_squares / n)) / F.sqrt(variance))
    )


def _serial_correlation_test(token: Column, alphabet: Column, n: Column) -> Column:
    """Return the log p-value for the circular lag-1 autocorrelation of the characters' alphabet positions."""

    def compute_z_score(values: Column) -> Column:
        mean_correction = total(values, lambda value: value) ** 2 / n
        products = F.transform(
            values, lambda value, i: value * values[(i + 1) % F.size(values)]
        )
        covariance = total(products, lambda product: product) - mean_correction
        correlation = F.try_divide(
            covariance, total(values, lambda value: value * value) - mean_correction
        )
        return (correlation + 1 / (n - 1)) * F.sqrt(n + 1)

    values = F.transform(
        F.split(token, ""), lambda character: F.position(character, alphabet)
    )
    return _log_two_sided_p_value(bind_once(values, compute_z_score))


def score_randomness(token: Column) -> Column:
    """Return `encoding` and `p_value` for a token of two or more base64 characters. Ordinary text has p near zero."""

    def build_sample(text: Column) -> Column:
        def match_encoding(candidate: Encoding) -> Column:
            encoding = F.struct(
                F.lit(candidate.name).alias("name"),
                F.lit(candidate.alphabet).alias("alphabet"),
            )
            return F.when(text.rlike(f"^{candidate.pattern}$"), encoding)

        return F.struct(
            text.alias("text"),
            F.coalesce(*map(match_encoding, ENCODINGS)).alias("encoding"),
            F.length(text).cast("double").alias("n"),
            _class_counts(text).alias("counts"),
        )

    def run_tests(sample: Column) -> Column:
        text = sample["text"]
        alphabet = sample["encoding"]["alphabet"]
        n = sample["n"]
        counts = sample["counts"]
        log_p = (
            _uniformity_test(text, alphabet, n, counts)
            + _runs(text, n, counts)
            + _serial_correlation_test(text, alphabet, n)
        )
        p_value = bind_once(-log_p, lambda x: F.exp(-x) * (1 + x + x**2 / 2 + x**3 / 6))
        return F.struct(
            sample["encoding"]["name"].alias("encoding"), p_value.alias("p_value")
        )

    return bind_once(bind_once(F.translate(token, "-_", "+/"), build_sample), run_tests)
