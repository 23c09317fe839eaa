"""Resolve page links to absolute URLs."""

import html
import re
from urllib.parse import urljoin

import pyarrow as pa

from stationload.llm.tasks.texts import iter_strings

# Inside an attribute, `&copy=1` is a query parameter; only `&copy;` is a character reference.
_HTML_ENTITY_PATTERN = re.compile(r"&#?\w+;")


def resolve(bases: pa.Array, references: pa.Array) -> pa.Array:
    """Resolve each reference against its base URL, returning null if either is malformed."""

    def resolve_url(base: str, reference: str) -> str | None:
        try:
            return urljoin(
                base,
                _HTML_ENTITY_PATTERN.sub(
                    lambda match: html.unescape(match[0]), reference
                ),
            )
        except ValueError:
            return None

    return pa.array(
        list(map(resolve_url, iter_strings(bases), iter_strings(references))),
        pa.string(),
    )
