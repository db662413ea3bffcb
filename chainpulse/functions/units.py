"""Column helpers: big-number text, unit scaling and UTC time buckets.

All time arithmetic is done on Unix seconds (longs) and only turned into a
timestamp at the end, so bucket boundaries are UTC whatever the session time
zone is, and everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit constants of the storage network.
ATTO = 1e18                 # atto-tokens per token
PIB = 2.0 ** 50             # bytes per PiB
GIB32 = 2.0 ** 35           # bytes in a 32 GiB sector
Q128 = 2.0 ** 128           # fixed-point scale of the smoothed estimates
EPOCH_SECONDS = 30          # one epoch (height) every 30 s
EPOCHS_PER_DAY = 2880
GENESIS = 1672531200        # Unix seconds of height 0 in the bundled exports
SECTOR_GIB = 32             # every sector is counted as 32 GiB
VESTING_DAYS = 180          # linear vesting period of mined rewards
PLEDGE_DAYS = 20.0          # horizon of the initial-pledge projection
FAULT_FEE_DAYS = 2.14       # horizon of the fault-fee projection
PRICE_SINCE_MS = 1598918400000   # 2020-09-01 00:00 UTC, exclusive price cutoff

HOUR = 3600
DAY = 86400
_GRAIN_SECONDS = {"hour": HOUR, "day": DAY}


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def big(c: Column | str) -> Column:
    """Big-number text as a double; text that is not a number gives null."""
    return _c(c).try_cast("double")


def tokens(c: Column | str) -> Column:
    """Atto-token text as tokens."""
    return big(c) / F.lit(ATTO)


def pib(c: Column | str) -> Column:
    """Byte text as PiB."""
    return big(c) * F.lit(1.0 / PIB)


def q128(c: Column | str) -> Column:
    """Q.128 fixed-point text decoded to a double."""
    return big(c) * F.lit(1.0 / Q128)


def grain_seconds(grain: str) -> int:
    try:
        return _GRAIN_SECONDS[grain]
    except KeyError:
        raise ValueError(f"grain must be 'hour' or 'day', not {grain!r}") from None


def floor_seconds(seconds: Column | str, grain: str) -> Column:
    """Unix seconds floored to the start of their UTC hour or day (a long)."""
    s = _c(seconds)
    return s - F.pmod(s, F.lit(grain_seconds(grain)))


def ts(seconds: Column | str) -> Column:
    """Unix seconds as a timestamp."""
    return F.timestamp_seconds(_c(seconds))


def utc_date(seconds: Column | str) -> Column:
    """UTC calendar date of Unix seconds."""
    s = _c(seconds)
    return F.date_from_unix_date(((s - F.pmod(s, F.lit(DAY))) / F.lit(DAY)).cast("int"))


def epoch_seconds(epoch: Column | str, genesis: int = GENESIS) -> Column:
    """Unix seconds of a chain height."""
    return F.lit(genesis) + F.lit(EPOCH_SECONDS) * _c(epoch)


def epoch_date(epoch: Column | str, genesis: int = GENESIS) -> Column:
    """UTC date on which a chain height falls."""
    return utc_date(epoch_seconds(epoch, genesis))


# Spellings of a boolean flag after trimming and case-folding.
TRUE_WORDS = ["true", "t", "yes", "y", "on", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "off", "0"]


def flag_text(c: Column | str) -> Column:
    return F.lower(F.trim(_c(c)))


def is_true(c: Column | str) -> Column:
    """True for a true spelling; false for null and anything else."""
    return F.coalesce(flag_text(c).isin(TRUE_WORDS), F.lit(False))


def as_boolean(c: Column | str) -> Column:
    """Three-valued flag: true, false, or null for an unknown spelling."""
    t = flag_text(c)
    return (F.when(t.isin(TRUE_WORDS), F.lit(True))
            .when(t.isin(FALSE_WORDS), F.lit(False)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when either is null or den is zero (never raises)."""
    return F.when(den != 0, num / den)


def is_big_text(c: Column | str) -> Column:
    """True when the text is an optional minus sign followed by ASCII digits."""
    return _c(c).rlike(r"^-?[0-9]+$")
