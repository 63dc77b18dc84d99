"""Plain-Python statement of message acceptance, for comparison in tests."""

from __future__ import annotations

import json


def classify(value: bytes) -> tuple[str | None, str | None, str | None, float | None]:
    """(error, url, review, score) of one payload, by Python's json module."""
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return ("bad_utf8", None, None, None)
    try:
        obj = json.loads(text)
    except (ValueError, RecursionError):
        return ("bad_json", None, None, None)
    if not isinstance(obj, dict):
        return ("bad_json", None, None, None)
    if "url" not in obj:
        return ("missing_url", None, None, None)
    if "review" not in obj:
        return ("missing_review", None, None, None)
    url = obj["url"]
    if url is not None and not isinstance(url, str):
        return ("bad_url_type", None, None, None)
    review = obj["review"]
    return (None, url, review if isinstance(review, str) else None,
            1.0 if review == "positive" else 0.0)
