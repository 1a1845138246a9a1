"""Column expressions on integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every composite 32-bit integer has a prime factor below this.
_ROOT = 46_341

# Largest exponent any factor can have in a 32-bit integer (2^31).
_MAX_EXPONENT = 31


def _primes_below(limit: int) -> list[int]:
    composite = {m for p in range(2, int(limit**0.5) + 1) for m in range(p * p, limit, p)}
    return [n for n in range(2, limit) if n not in composite]


def prime_factors(n: Column) -> Column:
    """Prime factors of ``n`` in ascending order, repeated by multiplicity.

    Values below 2 (and nulls) give an empty array; values beyond 32 bits
    raise an error.  Only primes up to the square root of ``n`` are tried: the
    list of them is a constant of the plan, of which each value reads the part
    it needs.  Each prime that divides is divided out completely, and whatever
    remains above 1 at the end is itself prime.  Everything is array functions
    in one projection, so no Python runs.
    """
    value = F.when(n > 2**31 - 1, F.raise_error(F.lit("prime_factors takes 32-bit integers"))).otherwise(n).cast("bigint")
    root = F.greatest(F.floor(F.sqrt(value)), F.lit(2))
    primes = F.split(F.lit(" ".join(map(str, _primes_below(_ROOT)))), " ").cast("array<int>")
    # There are never more than 1.25506 x / ln x primes up to x.
    needed = F.ceil(1.2551 * root / F.log(root)).cast("int")
    divisors = F.filter(F.slice(primes, F.lit(1), needed), lambda p: value % p == 0)
    start = F.struct(value.alias("rem"), F.array().cast("array<bigint>").alias("factors"))

    def divide_out(acc: Column, d: Column) -> Column:
        rem = acc["rem"]
        powers = F.aggregate(
            F.sequence(F.lit(1), F.lit(_MAX_EXPONENT)),
            F.struct(rem.alias("rem"), F.lit(0).alias("times")),
            lambda st, _i: F.when(
                st["rem"] % d == 0,
                F.struct((st["rem"] / d).cast("bigint").alias("rem"), (st["times"] + 1).alias("times")),
            ).otherwise(st),
        )
        divided = F.struct(
            powers["rem"].alias("rem"),
            F.concat(acc["factors"], F.array_repeat(d.cast("bigint"), powers["times"])).alias("factors"),
        )
        return F.when(rem % d != 0, acc).otherwise(divided)

    folded = F.aggregate(divisors, start, divide_out)
    factors = F.when(
        folded["rem"] > 1, F.concat(folded["factors"], F.array(folded["rem"]))
    ).otherwise(folded["factors"])
    return F.when(value >= 2, factors.cast("array<int>")).otherwise(F.array().cast("array<int>"))
