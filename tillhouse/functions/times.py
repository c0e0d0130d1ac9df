"""Event-time parsing and UTC date arithmetic, independent of the session time zone."""

SECONDS_PER_DAY = 86_400

# Format name -> (regex, Spark datetime pattern). Slash-separated dates are month first.
_EVENT_TIME_FORMATS = {
    "month_first": (r"\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d", "M/d/yyyy H:mm"),
    "iso": (r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "yyyy-MM-dd HH:mm:ss"),
}


def _parse_with_format(text: str, fmt: str) -> str:
    # Check the regex first to avoid a parser exception for every value in a different format.
    regex, pattern = _EVENT_TIME_FORMATS[fmt]
    utc_timestamp = f"try_to_timestamp(concat(trim({text}), 'Z'), '{pattern}X')"
    return rf"CASE WHEN {text} RLIKE r'^ *{regex} *\z' THEN {utc_timestamp} END"


def event_time(text: str) -> str:
    """Parse ``text`` as a UTC timestamp. Unknown formats and invalid dates or times yield null."""
    return f"coalesce({', '.join(_parse_with_format(text, fmt) for fmt in _EVENT_TIME_FORMATS)})"


def detect_event_time_format(text: str) -> str:
    """Detect the timestamp format of ``text``: ``month_first``, ``iso`` or ``unreadable``."""
    cases = (
        f"WHEN {_parse_with_format(text, fmt)} IS NOT NULL THEN '{fmt}'"
        for fmt in _EVENT_TIME_FORMATS
    )
    return f"CASE {' '.join(cases)} ELSE 'unreadable' END"


def utc_date(timestamp: str) -> str:
    """Extract the UTC date from ``timestamp``."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def utc_hour(timestamp: str) -> str:
    """Extract the UTC hour (0-23) from ``timestamp``."""
    return f"int(pmod(unix_seconds({timestamp}), {SECONDS_PER_DAY}) DIV 3600)"


def format_utc_timestamp(timestamp: str) -> str:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC."""
    return f"""concat(string({utc_date(timestamp)}), format_string(' %02d:%02d:%02d.%06d',
        {utc_hour(timestamp)},
        pmod(unix_seconds({timestamp}), 3600) DIV 60,
        pmod(unix_seconds({timestamp}), 60),
        pmod(unix_micros({timestamp}), 1000000)))"""
