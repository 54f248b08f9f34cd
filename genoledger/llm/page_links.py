"""Extract URL aliases from canonical links, meta refresh tags and crawler redirects."""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Also match comments and raw text elements, so that tags inside them are skipped.
_HEAD_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    r"|(script|style|title|textarea)(?=[\s/>]).*?(?:</\1|\z)"
    r"""|((?:link|meta|base)\s(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+))"""
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*))|[^\s=/"']+"""
)
_TERMINATED_CHAR_REFERENCE = re.compile(r"&#?\w{1,32};")
_META_REFRESH_PATTERN = re.compile(
    r"""\s*[0-9.]+[\s;,]+(?:url\s*=\s*)?["']?([^"']*)""", re.IGNORECASE
)


def extract_alias_tags(markup: Column) -> Column:
    """Extract the HTML tags that may declare a URL alias or the base URL used to resolve one."""
    tags = F.regexp_extract_all(markup, F.lit(_HEAD_TAGS), 2)
    return F.filter(tags, lambda tag: tag.rlike(r"(?i)\Abase|canonical|refresh"))


def parse_alias_links(pages: DataFrame) -> DataFrame:
    """Return ``url`` and ``location`` for every alias link in ``tags``, the output of :func:`extract_alias_tags`."""

    @F.arrow_udf("array<string>")
    def extract_locations(urls: pa.Array, tags: pa.Array) -> pa.Array:
        return pa.array(
            map(list, map(aliases_in, urls.to_pylist(), tags.to_pylist())),
            pa.list_(pa.string()),
        )

    pages_with_tags = pages.filter("url IS NOT NULL AND size(tags) > 0")
    return pages_with_tags.select(
        "url", F.explode(extract_locations("url", "tags")).alias("location")
    )


def resolve_redirects(redirects: DataFrame) -> DataFrame:
    """Resolve each ``location``, which may be relative, against its ``url``. Rows where either is null are dropped."""

    @F.arrow_udf("string")
    def resolve_locations(urls: pa.Array, locations: pa.Array) -> pa.Array:
        return pa.array(
            map(_resolve_url, urls.to_pylist(), locations.to_pylist()), pa.string()
        )

    non_null_redirects = redirects.selectExpr(
        "string(url) AS url", "string(location) AS location"
    ).dropna()
    return non_null_redirects.select(
        "url", resolve_locations("url", "location").alias("location")
    )


def aliases_in(url: str, tags: Iterable[str]) -> Iterator[str]:
    """Yield the absolute canonical and meta refresh URLs declared by the tags of the page at ``url``."""
    parsed_tags = [(tag[:4].lower(), _parse_attributes(tag[4:])) for tag in tags]
    base = next(
        (
            _resolve_url(url, attrs["href"])
            for name, attrs in parsed_tags
            if name == "base" and "href" in attrs
        ),
        url,
    )
    for name, attrs in parsed_tags:
        if (
            name == "link"
            and "canonical" in attrs.get("rel", "").lower().split()
            and attrs.get("href", "").strip()
        ):
            yield _resolve_url(base, attrs["href"])
        elif name == "meta" and attrs.get("http-equiv", "").lower() == "refresh":
            if (
                refresh := _META_REFRESH_PATTERN.match(attrs.get("content", ""))
            ) and refresh[1].strip():
                yield _resolve_url(base, refresh[1])


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse attributes, keeping the first of any duplicates. ``&copy=1`` in a URL has no ``;``, so is not unescaped."""
    raw_attrs = {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(text))
    }
    return {
        name: _TERMINATED_CHAR_REFERENCE.sub(
            lambda match: html.unescape(match[0]), value
        )
        for name, value in raw_attrs.items()
    }


def _resolve_url(base: str, reference: str) -> str:
    """Resolve ``reference`` against ``base``, returning an empty string for a malformed URL."""
    try:
        return urljoin(base, reference.strip())
    except ValueError:
        return ""
