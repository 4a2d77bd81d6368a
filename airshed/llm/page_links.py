"""Extraction of URL aliases from HTML pages: canonical links and meta refresh redirects."""

import html
import re
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract_all

from airshed.llm.tasks import Columns, map_chunks

# Comments and scripts also match, with an empty capture group, so that tags inside them are skipped.
_TAG_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta|base)\s[^<>]*)>)"
_RELEVANT_TAG_PATTERN = r"(?i)^base|canonical|refresh"
_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))"""
)
_REFRESH_PATTERN = re.compile(
    r"""\s*[\d.]+[\s;,]+(?:url\s*=\s*)?(['"]?)(.*)""", re.IGNORECASE | re.DOTALL
)


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return the page ``url`` and absolute ``target`` of every canonical link and meta refresh redirect in ``html``.

    The HTML is scanned in the JVM, so only the few relevant tags are sent to Python. Invalid target URLs are skipped.
    """
    tags = regexp_extract_all(pages["html"].cast("string"), lit(_TAG_PATTERN))
    page_tags = pages.select(
        pages["url"].cast("string"),
        F.filter(tags, lambda tag: tag.rlike(_RELEVANT_TAG_PATTERN)).alias("tags"),
    )
    return map_chunks(page_tags, _resolve_links, "url STRING, target STRING")


def _resolve_links(chunk: pa.RecordBatch) -> Iterator[Columns]:
    pages = zip(
        chunk["url"].cast(pa.large_binary()).to_pylist(),
        chunk["tags"].cast(pa.list_(pa.binary())).to_pylist(),
    )
    urls, targets = [], []
    for url, tags in pages:
        if url and tags:
            page_url = url.decode(errors="replace")
            targets += _extract_target_urls(
                page_url, [tag.decode(errors="replace") for tag in tags]
            )
            urls += [page_url] * (len(targets) - len(urls))
    yield {"url": urls, "target": targets}


def _extract_target_urls(url: str, tags: list[str]) -> Iterator[str]:
    base_urls, references = [], set()
    for tag in tags:
        tag_name = tag[:4].lower()
        attrs = {
            key.lower(): html.unescape("".join(value_groups)).strip()
            for key, *value_groups in _ATTRIBUTE_PATTERN.findall(tag)[::-1]
        }
        if tag_name == "base" and "href" in attrs:
            base_urls.append(attrs["href"])
        elif tag_name == "link" and "canonical" in attrs.get("rel", "").lower().split():
            references.add(attrs.get("href", ""))
        elif tag_name == "meta" and attrs.get("http-equiv", "").lower() == "refresh":
            if refresh_match := _REFRESH_PATTERN.fullmatch(attrs.get("content", "")):
                references.add(refresh_match[2].removesuffix(refresh_match[1]).strip())
    for reference in filter(None, references):
        try:
            yield urljoin(urljoin(url, base_urls[0]) if base_urls else url, reference)
        except ValueError:
            continue
