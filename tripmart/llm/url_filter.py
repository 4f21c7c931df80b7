"""Allow or block web pages by URL, also under their other addresses.

Rules name a host and the beginning of a path.  A page that no rule names can
still be another address of a blocked one: its canonical link, a redirect, or
the same address with another scheme, a mobile host or tracking parameters.
Those equivalences are edges of a graph; the block decision of a page reaches
all pages in its connected component, unless a page of it is explicitly allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.session import checkpointed

#: Host labels that serve the same site to other devices.
ALIAS_HOSTS = ("www", "m", "mobile", "amp")
#: Parameters that tell where a visitor came from and not what the page shows.
TRACKING = r"(?i)^(?:utm_[^=]*|ref|gclid|fbclid)(?:=|$)"
# Possessive quantifiers keep the patterns linear; quoted values may hold any character.
_TAG = r"""(?i)<(?:link|meta|base)(?=[\s/])(?:[^<>"']++|"[^"]*+"|'[^']*+')*+>"""
_ATTRIBUTE = r"""[^\s"'<>/=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>]++))?+"""


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null.

    ``rules`` are (``host/path``, ``allow`` or ``block``).  A rule fits its host
    and every subdomain when the path begins with the rule's.  Of two equally
    long rules the one with the longer host wins.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[0]), -r[0].index("/"), r[0]))
    found = None
    for rule, verdict in ordered:
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found if found is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def canonical_form(url: Column) -> Column:
    """The address without scheme, device host, tracking parameters, fragment, ``.html`` and closing slash.

    The other parameters follow in sorted order.
    """
    host = F.regexp_replace(url_host(url), rf"^(?:(?:{'|'.join(ALIAS_HOSTS)})\.)+(?=[^.]+\.)", "")
    query = F.regexp_extract(url, r"^(?s:.*?)://[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    return F.concat(host, F.regexp_replace(url_path(url), r"(?:/index)?(?:\.html?)?/*$", ""),
                    F.regexp_replace(kept, r"^(?=.)", "?"))


def _attribute(tag: Column, name: str) -> Column:
    """The value of an attribute of an HTML tag, or null."""
    inside = F.regexp_replace(tag, r"^<\w+", "")
    found = F.filter(F.regexp_extract_all(inside, F.lit(_ATTRIBUTE), F.lit(0)), lambda a: a.rlike(rf"(?i)^{name}\s*="))
    value = F.regexp_replace(F.get(found, F.lit(0)), r"""^[^=]*+=\s*+["']?|["']$""", "")
    return F.trim(F.regexp_replace(value, r"(?i)&(?:amp|#38|#x26);", "&"))


def _linked(tag: Column) -> Column:
    """Where a canonical link or a refresh leads, as written; null for other tags."""
    content = F.regexp_replace(_attribute(tag, "content"), r"(?i)^\s*+[0-9.]*+\s*+[;,]?+\s*+(?:url\s*+=\s*+)?+", "")
    return (F.when(tag.rlike("(?i)^<link") & _attribute(tag, "rel").rlike(r"(?i)(?:^|\s)canonical(?:\s|$)"), _attribute(tag, "href"))
            .when(tag.rlike("(?i)^<meta") & _attribute(tag, "http-equiv").rlike("(?i)^refresh$"),
                  F.regexp_replace(content, r"""(?s)^"([^"]*+).*+|^'([^']*+).*+""", "$1$2")))


def resolved(link: Column, page: Column) -> Column:
    """The address of a link on a page; each step handles one form, and a line break parts what is left."""
    address = F.concat(F.regexp_replace(page, r"\n", ""), F.lit("\n"), F.regexp_replace(link, r"\n", ""))
    site = r"^([^:/]*+://[^/?#\n]*+)"
    for form, result in (
        (r"^[^\n]*+\n([A-Za-z][A-Za-z0-9+.-]*+:)", "$1"),  # absolute
        (r"^([^:/]*+:)[^\n]*+\n//", "$1//"),
        (site + r"[^\n]*+\n/", "$1/"),
        (r"^([^?#\n]*+)[^\n]*+\n\?", "$1?"),
        (r"^([^#\n]*+)[^\n]*+\n(?=#|$)", "$1"),
        (site + r"(?:[?#][^\n]*+)?+\n", "$1/"),
        (r"^([^?#\n]*/)[^\n]*+\n", "$1"),
    ):
        address = F.regexp_replace(address, form, result)
    return address


def _without_dots(url: Column) -> Column:
    """The address with ``.`` and ``..`` in its path carried out."""
    steps = F.aggregate(F.split(url_path(url), "/"), F.array().cast("array<string>"), lambda done, step: (
        F.when(step == ".", done).when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .otherwise(F.concat(done, F.array(step)))))
    return F.when(url_path(url).contains("/."), F.concat(
        F.lit("http://"), url_host(url), F.array_join(steps, "/"), F.regexp_extract(url, r"^[^?#]*+(\?[^#]*+)", 1))).otherwise(url)


def alias_edges(pages: DataFrame) -> DataFrame:
    """Pairs of equivalent addresses: page to canonical form, canonical links and redirect targets.

    ``a`` is the page's address, ``b`` the other one's canonical form and ``target`` that
    one as the page gives it.
    """
    none = F.array().cast("array<string>")
    tags = pages.filter(url_host(F.col("url")) != "").select(
        "url", F.coalesce(F.regexp_extract_all("html", F.lit(_TAG), F.lit(0)), none).alias("tags"))
    bases = F.filter(F.transform(F.filter("tags", lambda t: t.rlike("(?i)^<base")), lambda t: _attribute(t, "href")), lambda h: h.isNotNull())
    links = tags.select("url", F.filter(F.transform("tags", _linked), lambda h: h != "").alias("links"),
                        F.coalesce(resolved(F.get(bases, F.lit(0)), F.col("url")), F.col("url")).alias("start"))
    # Nested transforms name each step's value, so that no expression is repeated.
    targets = F.transform(F.transform("links", lambda h: resolved(h, F.col("start"))), _without_dots)
    targets = F.filter(targets, lambda u: url_host(u) != "")
    return links.select(F.col("url").alias("a"), F.explode(F.concat(F.array("url"), targets)).alias("target")).select(
        "a", canonical_form(F.col("target")).alias("b"), "target")


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Judge every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_by``.

    A page that a rule fits gets the rule's verdict.  Any other page is blocked
    when an address equivalent to its own is blocked and none is allowed, and
    allowed otherwise; the addresses that links lead to count whether or not they
    are among the pages; ``blocked_by`` then names the smallest rule that blocked
    it.  Null or malformed addresses have an empty host and path, no rule and no
    aliases.  Every input row gives one output row.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path"),
                          matching_rule(host, path, rules).alias("by"))
    edges = checkpointed(alias_edges(pages.select("url", "html")).withColumn("by", F.when(
        F.col("a") != F.col("target"), matching_rule(url_host(F.col("target")), url_path(F.col("target")), rules))))
    classes = connected_components(edges.select("a", "b"))
    placed = judged.join(classes.withColumnRenamed("node", "url"), "url", "left")
    linked = edges.filter("by is not null").select(F.col("a").alias("node"), "by").distinct().join(classes, "node").select("component", "by")
    decided = (placed.filter("by is not null and component is not null").select("component", "by").union(linked).groupBy("component")
               .agg(F.max(F.col("by.verdict") == "allow").alias("allowed"),
                    F.min(F.when(F.col("by.verdict") == "block", F.col("by.rule"))).alias("blocked_by"))
               .filter("not allowed").drop("allowed"))
    return placed.join(decided, "component", "left").select(
        "page_id", "host", "path", F.col("by.rule").alias("rule"),
        F.coalesce("by.verdict", F.when(F.col("blocked_by").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("by").isNull(), F.col("blocked_by")).alias("blocked_by"))
