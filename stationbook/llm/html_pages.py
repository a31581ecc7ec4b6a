"""Lenient single-pass HTML parser that extracts visible text, title, metadata and links."""

from __future__ import annotations

import codecs
import re
from contextlib import suppress
from dataclasses import dataclass, field
from html import unescape

# Elements whose content is not parsed as markup and is excluded from the visible text.
_RAW_ELEMENTS = "script|style|title|template|noscript|iframe"
# Elements that begin and end a line of text.
_BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary "
    "table td th tr ul".split()
)
# Maps each linking element to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    **dict.fromkeys(["a", "area", "base", "link"], "href"),
    **dict.fromkeys(
        ["audio", "embed", "iframe", "img", "script", "source", "video"], "src"
    ),
    "form": "action",
}

# Unclosed constructs match to the end of the page, so no input causes backtracking.
_INSIDE_TAG = r"""(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*"""
_MARKUP = re.compile(
    rf"<(?:({_RAW_ELEMENTS})(?![^\s/>])({_INSIDE_TAG})>?(.*?)(?:</\1(?![^\s/>])[^>]*>?|\Z)"
    rf"|(/?[a-z][^\s/>]*)({_INSIDE_TAG})>?"
    r"|!--.*?(?:-->|\Z)"
    r"|[!?/][^>]*>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)


@dataclass
class Page:
    """A parsed HTML page. ``lines`` holds the visible text, with whitespace collapsed."""

    title: str | None = None
    lines: list[str] = field(default_factory=list)
    metas: list[dict[str, str]] = field(default_factory=list)
    # Each link has a ``path`` (element and attribute), an unresolved ``url`` and optional ``text``.
    links: list[dict[str, str]] = field(default_factory=list)


def decode_page(payload: bytes, content_type: str) -> str:
    """Decode a page using its BOM, header charset or in-page charset, falling back to UTF-8."""
    if payload.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return payload.decode("utf-16", "replace")
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        payload[:1024].decode("latin-1")
    )
    if charset_match and not payload.startswith(codecs.BOM_UTF8):
        with suppress(LookupError, UnicodeError):
            # Some codecs emit lone surrogates, which cannot be encoded as UTF-8.
            return (
                payload.decode(charset_match[1], "replace")
                .encode(errors="replace")
                .decode()
            )
    return payload.decode("utf-8-sig", "replace")


def parse_page(html: str) -> Page:
    """Parse an HTML page, tolerating malformed markup."""
    page, blocks, anchor_text = Page(), [[]], None
    leading_text, *tokens = _MARKUP.split(html)
    blocks[0].append(leading_text)
    for raw_name, raw_attrs, raw_text, name, attrs, text in zip(
        *[iter(tokens)] * 6, strict=True
    ):
        name = (name or raw_name or "").lower()
        if name.lstrip("/") in _BLOCK_ELEMENTS:
            blocks.append([])
        elif name == "/a":
            anchor_text = None
        elif name == "title" and page.title is None:
            page.title = _normalize_text(raw_text)
        elif name == "meta":
            page.metas.append(_parse_attributes(attrs))
        elif name in _LINK_ATTRIBUTES and (
            link := _extract_link(name, attrs or raw_attrs or "")
        ):
            page.links.append(link)
            if name == "a":
                anchor_text = link["text"] = []
        if text:
            blocks[-1].append(text)
            if anchor_text is not None:
                anchor_text.append(text)
    for link in page.links:
        if "text" in link:
            link["text"] = _normalize_text("".join(link["text"]))
    page.lines = [
        line for block in blocks if block and (line := _normalize_text("".join(block)))
    ]
    return page


def _extract_link(element: str, attribute_text: str) -> dict | None:
    attribute = _LINK_ATTRIBUTES[element]
    url = _parse_attributes(attribute_text).get(attribute)
    return (
        {"path": f"{element.upper()}@/{attribute}", "url": url.strip()} if url else None
    )


def _parse_attributes(attribute_text: str) -> dict[str, str]:
    attributes: dict[str, str] = {}
    for name, *value_groups in _ATTRIBUTE.findall(attribute_text):
        attributes.setdefault(name.lower(), _unescape_attribute("".join(value_groups)))
    return attributes


def _unescape_attribute(value: str) -> str:
    """Unescape only semicolon-terminated references, so ``&copy=1`` in a URL is preserved."""
    return (
        re.sub(r"&#?\w+;", lambda match: _unescape(match[0]), value)
        if "&" in value
        else value
    )


def _unescape(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric reference with thousands of digits exceeds Python's int conversion limit.
        return text


def _normalize_text(text: str) -> str:
    return " ".join(_unescape(text).split())
