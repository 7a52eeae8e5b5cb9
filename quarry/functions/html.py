"""HTML body to text: the one step of page cleaning that runs in Python.

Removing non-content elements needs a small nesting-aware scan (an element contains nested
elements of the same name), and decoding entities needs the full HTML5 entity table, which the
standard library's ``html.unescape`` carries.  Both run in a plain Python UDF, which gets a hundred
pages at a time; an Arrow batch has ten thousand, so a worker's memory would grow with the length of
the pages.  Control characters, whitespace and the length cut are then applied with JVM expressions.
"""

from __future__ import annotations

import html
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Elements whose whole content is dropped before tags are stripped.
NON_CONTENT_TAGS = ("script", "style", "noscript", "nav", "footer", "aside", "form", "iframe")

# Of these, the ones that a slash before '>' does not close: their content follows all the same.
RAW_TEXT_TAGS = ("script", "style", "noscript", "iframe")

_ELEMENT_TAG = re.compile(r"<(/?)(" + "|".join(NON_CONTENT_TAGS) + r")(?=[\s/>])[^>]*>", re.IGNORECASE)
_ANY_TAG = re.compile(r"<[^>]*>")


def drop_elements(body: str) -> str:
    """Remove each non-content element with everything inside it.

    Inside an open element only tags of its own name count, so markup such as ``</p>`` in a
    script never ends it, and nested same-name elements go with the outermost.  An element that
    is never closed runs to the end of the body.  A tag such as ``<form/>`` is an element of its
    own without content.
    """
    out = []
    pos = 0
    open_name = None
    depth = 0
    for m in _ELEMENT_TAG.finditer(body):
        closing, name = m.group(1) == "/", m.group(2).lower()
        without_content = m.group(0).endswith("/>") and not closing
        if open_name is None:
            if closing:
                continue
            out.append(body[pos:m.start()])
            if without_content and name not in RAW_TEXT_TAGS:
                pos = m.end()
            else:
                open_name, depth = name, 1
            continue
        if name != open_name or without_content:
            continue
        depth += -1 if closing else 1
        if depth == 0:
            open_name, pos = None, m.end()
    if open_name is None:
        out.append(body[pos:])
    return "".join(out)


def html_to_text(body: str) -> str:
    """Drop non-content elements, strip remaining tags, decode entities."""
    return html.unescape(_ANY_TAG.sub("", drop_elements(body)))


# Ship this module's code with the UDF instead of importing it on executors, so workers need
# only the standard library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Pages whose text is held at once, before it goes into an Arrow array.
SLICE_PAGES = 64


def texts_of(bodies: pa.Array) -> pa.Array:
    """Text of each HTML body of an Arrow array, for callers that hold one; null stays null."""
    slices = (bodies[at : at + SLICE_PAGES] for at in range(0, len(bodies), SLICE_PAGES))
    return pa.concat_arrays([pa.array([], pa.string()), *(
        pa.array([html_to_text(b.as_py()) if b.is_valid else None for b in some], pa.string()) for some in slices)])


@F.udf(StringType(), useArrow=False)
def _html_to_text_udf(body: str | None) -> str | None:
    return None if body is None else html_to_text(body)


def page_body_text(body: Column, content_type: Column) -> Column:
    """HTML bodies reduced to text; other bodies unchanged.  NULL stays NULL."""
    is_html = F.lower(F.coalesce(content_type, F.lit(""))).startswith("text/html")
    # Both branches of a condition that holds a Python function are evaluated, so other bodies are
    # blanked out before they would be sent to Python.
    return F.when(is_html, _html_to_text_udf(F.when(is_html, body))).otherwise(body)
