"""Parse job parameters, which schedulers pass as strings, and provide the jobs' local time."""

import re
from datetime import date, datetime, timedelta, timezone

# The reporting calendar runs on Bogota time, which is UTC-5 all year.
LOCAL_ZONE = timezone(timedelta(hours=-5), "America/Bogota")


def local_now() -> datetime:
    """Return the current Bogota time as a naive datetime, matching the stored tables."""
    return datetime.now(LOCAL_ZONE).replace(tzinfo=None)


def parse_date(name: str, text: str) -> date:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return date.fromisoformat(text)
    except ValueError:
        pass
    raise ValueError(f"the {name} must be a date as yyyy-MM-dd, not {text!r}")


def parse_integer(name: str, text: str, bits: int = 64) -> int:
    """Parse a signed integer that fits in the given number of bits."""
    if not re.fullmatch(r"[+-]?[0-9]{1,19}", text) or abs(int(text)) >= 2 ** (bits - 1):
        raise ValueError(
            f"the {name} must be a whole number of {bits} bits, not {text!r}"
        )
    return int(text)


def parse_flag(name: str, text: str) -> bool:
    """Parse 'true' or 'false' case-insensitively, treating an empty string as false."""
    if text.lower() not in ("true", "false", ""):
        raise ValueError(f"the {name} must be true or false, not {text!r}")
    return text.lower() == "true"
