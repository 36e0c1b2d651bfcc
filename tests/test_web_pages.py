"""Links in HTML, url resolution, and ranks of web pages against a plain version."""

from __future__ import annotations

from urllib.parse import urljoin

import pytest

from rankflow.plans import web
from rankflow.sources.web_pages import hrefs, resolved


@pytest.mark.parametrize(("page", "want"), [
    ('<a href="x">1</a><A HREF = \'y\' >2</A><a class=b href=z/>3</a><a/href=w>', ["x", "y", "z/", "w"]),
    ('<a href="first" href="second"><a name=n><a href><a href=>', ["first", "", ""]),
    ('<!-- <a href="no"> --><a href=yes><!--><a href=after><!-- --!><a href=more><!-- <a href=no>',
     ["yes", "after", "more"]),
    ('<script>"<a href=no>"</script ><title><a href=no></title><style></styles><a href=no></style><a href=yes>', ["yes"]),
    ('<a href="?a=1&amp;b=2&copy=3&lt;&#65;&#x42;&copy">', ["?a=1&b=2&copy=3<AB©"]),
    ('<a href=" \n x y\t">< a href=no></a href=no><abbr href=no><a title="<a href=no>" href=yes>', ["x y", "yes"]),
    ('<? <a href=no></><a href=yes></ <a href=no><!doctype html><a href=also>', ["yes", "also"]),
    ('<a href="yes"><a href="never closed', ["yes"]),
    ("<a href=yes><a href=no", ["yes"]),
    ("<textarea><a href=no>", []),
    ("", []),
])
def test_hrefs(page, want):
    assert list(hrefs(page)) == want


def test_resolution():
    base = "http://a/b/c/d;p?q"
    # The examples of RFC 3986, section 5.4.
    for link in ["g:h", "g", "./g", "g/", "/g", "//g", "?y", "g?y", "#s", "g#s", "g?y#s", ";x", "g;x", "", ".", "./",
                 "..", "../", "../g", "../..", "../../", "../../g", "../../../g", "/./g", "/../g", "g.", "..g",
                 "./../g", "./g/.", "g/./h", "g/../h", "g;x=1/../y", "g?y/../x"]:
        assert resolved(base, link) == urljoin(base, link).partition("#")[0], link
    assert resolved("HTTP://Host", "x/../Y?") == "HTTP://Host/Y?"
    assert resolved("http://h/a?b", "https://H/../c/./d/..") == "https://H/c/"


def test_page_ranks(spark):
    # Made-up pages: a repeated url, a hub, one without links, one without html, and rows that are no pages.
    rows = [("http://h/1#top", '<a href="2"><a href="2#x"><a href="/1"><a href="mailto:x@y">'),
            ("http://h/1", '<a href="https://new/">'), ("http://h/2", '<a href="1"><a href="3">'), ("http://h/3", None),
            ("http://h/4", "no links"), (None, '<a href="http://h/9">'), ("ftp://h/5", '<a href="http://h/9">'),
            ("/6", "")] + [(f"https://h/p{i}", '<a href="//new">') for i in range(30)]
    got = web.rank_pages(spark.createDataFrame(rows, "url string, html string")).collect()
    links = {"http://h/1": ["http://h/2", "http://h/2", "http://h/1", "https://new/"],
             "http://h/2": ["http://h/1", "http://h/3"], **{f"https://h/p{i}": ["https://new"] for i in range(30)}}
    crawled = {*links, "http://h/3", "http://h/4"}
    urls = crawled | {"https://new", "https://new/"}
    rank = dict.fromkeys(urls, 1 / len(urls))
    for _ in range(10):
        lost = sum(rank[u] for u in urls if u not in links)
        new = dict.fromkeys(urls, 0.15 / len(urls) + 0.85 * lost / len(urls))
        for u, targets in links.items():
            for t in targets:
                new[t] += 0.85 * rank[u] / len(targets)
        rank = new
    assert {r["url"]: r["rank"] for r in got} == pytest.approx(rank) and len(got) == len(urls)
    assert {r["url"] for r in got if r["crawled"]} == crawled
    assert web.rank_pages(spark.createDataFrame([], "url string, html string")).count() == 0
