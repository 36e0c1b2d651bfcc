"""Links of crawled web pages: the ``href`` of every ``a`` element, resolved against the page's own url."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from html.entities import html5

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

BLANK = "\t\n\f\r "
ABSOLUTE = r"(?i)^https?://[^/?#]+"
# A comment, another piece of markup without content, or the name of a start or end tag.
MARKUP = re.compile(rf"(?s)<!--(?:-?>|.*?(?:--!?>|\Z))|</>|<(?:[!?]|/[^a-zA-Z])[^>]*|<(/?[a-zA-Z][^{BLANK}/>]*)")
# One attribute: its name, and its value in one of three forms or a quote that nothing closes.
ATTRIBUTE = re.compile(rf"""[{BLANK}/]*([^{BLANK}/>][^{BLANK}/>=]*)"""
                       rf"""(?:[{BLANK}]*=[{BLANK}]*(?:"([^"]*)"|'([^']*)'|((?!["'])[^{BLANK}>]*)|(["'])))?""")
REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([a-zA-Z0-9]++(?:;|(?!=))))")
# Elements whose content is text, whatever it looks like.
TEXT_ONLY = {"script", "style", "title", "textarea", "xmp", "iframe", "noembed", "noframes"}
# Scheme, authority, path and query; the fragment is left out.
URL_PARTS = re.compile(r"(?s)(?:([a-zA-Z][a-zA-Z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?")


@lru_cache
def _end_of(name: str) -> re.Pattern:
    return re.compile(rf"(?i)</{name}(?=[{BLANK}/>])")


def _decoded(value: str) -> str:
    # In an attribute, a name without its semicolon counts only if nothing that could continue it follows.
    return REFERENCE.sub(lambda m: html5.get(m[1], m[0]) if m[1] else html.unescape(m[0]), value)


def hrefs(page: str) -> Iterator[str]:
    """The first ``href`` of every ``a`` start tag, decoded and trimmed."""
    at = 0
    while m := MARKUP.search(page, at):
        at = m.end()
        if not m[1]:
            continue
        name, href = m[1].lower(), None
        while a := ATTRIBUTE.match(page, at):
            at = a.end()
            if a[5]:
                return  # the tag never ends
            if href is None and a[1].lower() == "href":
                href = a[2] or a[3] or a[4] or ""
        if page.find(">", at) < 0 or name == "plaintext":
            return
        if name == "a" and href is not None:
            yield _decoded(href).strip(BLANK)
        if name in TEXT_ONLY:
            end = _end_of(name).search(page, at)
            if not end:
                return
            at = end.start()


def _without_dots(path: str) -> str:
    kept, last = [], ""
    for last in re.findall(r"/[^/]*|^[^/]+", path):
        if last == "/..":
            del kept[-1:]
        elif last != "/.":
            kept.append(last)
    return "".join(kept) + ("/" if last in ("/.", "/..") else "")


def resolved(base: str, link: str) -> str:
    """The url that ``link`` means on the page ``base``, by RFC 3986, without its fragment."""
    scheme, host, path, query = URL_PARTS.match(link).groups()
    own_scheme, own_host, own_path, own_query = URL_PARTS.match(base).groups()
    if scheme is None and host is None:
        if not path:
            path, query = own_path, own_query if query is None else query
        elif path[0] == "/":
            path = _without_dots(path)
        else:
            path = _without_dots((own_path.rpartition("/")[0] if own_path else "") + "/" + path)
        host = own_host
    else:
        path = _without_dots(path)
    return (f"{scheme or own_scheme}:" + (f"//{host}" if host is not None else "") + path
            + (f"?{query}" if query is not None else ""))


# Rows go to Python in small batches, so that many large pages never lie in memory at once.
@F.udf(returnType=ArrayType(StringType()), useArrow=False)
def _targets(url: str, page: str | None) -> list[str]:
    found = (resolved(url, link) for link in hrefs(page or ""))
    return [t for t in found if t.partition(":")[0].lower() in ("http", "https")]


def page_links(pages: DataFrame) -> DataFrame:
    """``url, targets``: for every row of ``pages`` (``url, html``), the http and https urls that it links to.

    Rows whose url is null or not an absolute http or https url are left out.
    Urls lose their fragment and stay as they are otherwise. Repeated links
    stay, and so do links of a page to itself. Null html has no links.
    """
    url = F.regexp_replace("url", "(?s)#.*", "")
    return pages.where(F.col("url").rlike(ABSOLUTE)).select(url.alias("url"), _targets(url, "html").alias("targets"))
