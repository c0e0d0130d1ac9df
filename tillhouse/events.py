"""Structured, single-line JSON logging for monitoring systems."""

import json
import logging

_LOG = logging.getLogger("tillhouse")


def log_event(event_type: str, severity: int = logging.INFO, **facts: object) -> None:
    """Log a JSON record containing ``event_type`` and the fields in ``facts``."""
    _LOG.log(severity, json.dumps({"event_type": event_type, **facts}, default=str))
