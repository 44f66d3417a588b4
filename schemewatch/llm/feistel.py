"""A keyed permutation of mixed-radix numbers as a Spark expression (based on Black and Rogaway, 2002)."""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from schemewatch.llm.expressions import bind_once

_ROUNDS = 10


@dataclass(frozen=True)
class Feistel:
    """A Feistel network whose halves are the even-indexed and odd-indexed digits of a number.

    Each round leaves one half unchanged and uses its keyed SHA-256 hash to shift each digit of the other half. Rounds
    are invertible for any radices, so the mapping is a format-preserving bijection.
    """

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, digits: Column, radices: Column, domain: str) -> Column:
        """Map an array with 0 <= digits[i] < radices[i] to another such array. Each `domain` has its own mapping."""
        domain_key = F.lit(hashlib.sha256(f"{domain}:{self.key}".encode()).hexdigest())
        first_round, last_round, sign = (
            (_ROUNDS - 1, 0, -1) if self.inverse else (0, _ROUNDS - 1, 1)
        )

        def run_rounds(moduli: Column) -> Column:
            def apply_round(state: Column, round_idx: Column) -> Column:
                def shift_digit(seed: Column, digit: Column, i: Column) -> Column:
                    digest = F.sha2(F.concat(seed, i.cast("string")), 256)
                    shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
                    shifted = F.pmod(digit + sign * shift, moduli[i]).cast("int")
                    return F.when((i + round_idx) % 2 == 0, shifted).otherwise(digit)

                fixed_half = F.filter(state, lambda _, i: (i + round_idx) % 2 == 1)
                seed = F.sha2(
                    F.concat(
                        domain_key,
                        F.struct(round_idx, moduli, fixed_half).cast("string"),
                    ),
                    256,
                )
                return bind_once(
                    seed,
                    lambda bound_seed: F.transform(
                        state, lambda digit, i: shift_digit(bound_seed, digit, i)
                    ),
                )

            return F.aggregate(
                F.sequence(F.lit(first_round), F.lit(last_round)),
                digits.cast("array<int>"),
                apply_round,
            )

        return bind_once(radices, run_rounds)
