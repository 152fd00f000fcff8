"""Exchange constants and limits, with argument validation helpers."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta
from typing import NamedTuple

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MARKETS = ("spot", "contract")
DATA_TYPES = ("trades", "klines", "fundingrate")

# Supported quote currency filters for each market's catalog. FUTURE matches all dated futures.
QUOTES = {
    "spot": (
        "EUR",
        "BRL",
        "PLN",
        "TRY",
        "SOL",
        "BTC",
        "ETH",
        "DAI",
        "BRZ",
        "USDT",
        "USDC",
        "USDE",
    ),
    "contract": ("USD", "USDT", "USDC", "FUTURE"),
}

# The exchange publishes historical data starting from this date, with a one-day delay.
HISTORY_FLOOR = datetime(2020, 12, 18, tzinfo=UTC)
PUBLICATION_DELAY = timedelta(days=1)

# Maximum number of bars returned per request.
PAGE_SIZE = 1000


class Frequency(NamedTuple):
    """A bar interval's API code and duration in seconds (``None`` for months, which vary in length)."""

    code: str
    seconds: int | None


# Bar frequencies supported by the exchange, finest first. Keys are case-sensitive: 1m is a minute, 1M a month.
FREQUENCIES = {
    "1m": Frequency("1", MINUTE),
    "5m": Frequency("5", 5 * MINUTE),
    "15m": Frequency("15", 15 * MINUTE),
    "30m": Frequency("30", 30 * MINUTE),
    "60m": Frequency("60", HOUR),
    "2h": Frequency("120", 2 * HOUR),
    "4h": Frequency("240", 4 * HOUR),
    "6h": Frequency("360", 6 * HOUR),
    "12h": Frequency("720", 12 * HOUR),
    "1d": Frequency("D", DAY),
    "1w": Frequency("W", 7 * DAY),
    "1M": Frequency("M", None),
}

TimeLike = datetime | date | str


def to_utc(value: TimeLike) -> datetime:
    """Convert a datetime, date or ISO string to a UTC datetime. Dates map to midnight; naive values are assumed UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def get_publication_cutoff(as_of: TimeLike) -> datetime:
    """Return the latest timestamp for which historical data is available at ``as_of``."""
    return to_utc(as_of) - PUBLICATION_DELAY


def require_one_of(name: str, value: object, allowed: Collection[str]) -> None:
    """Raise ``ValueError`` if ``value`` is not in ``allowed``."""
    if value not in allowed:
        raise ValueError(f"unknown {name} {value!r}; choose from {', '.join(allowed)}")


def require_markets(markets: Collection[str], quote: str | None = None) -> None:
    """Raise ``ValueError`` if ``markets`` is empty, or any market is unknown or doesn't support the ``quote`` filter."""
    for market in markets or (None,):
        require_one_of("market", market, MARKETS)
        if quote is not None:
            require_one_of(f"{market} quote", quote, QUOTES[market])


def require_frequencies(freqs: Collection[str]) -> None:
    """Raise ``ValueError`` if ``freqs`` is empty or contains an unknown frequency."""
    for freq in freqs or (None,):
        require_one_of("frequency", freq, FREQUENCIES)


def can_roll_up(source_freq: str, target_freq: str) -> bool:
    """Return whether every ``target_freq`` bar consists of multiple whole ``source_freq`` bars."""
    require_frequencies((source_freq, target_freq))
    source_s = FREQUENCIES[source_freq].seconds
    return (
        source_freq != target_freq
        and source_s is not None
        and (FREQUENCIES[target_freq].seconds or DAY) % source_s == 0
    )
