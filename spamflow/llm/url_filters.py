"""URL rules that also hold for a page's aliases: addresses joined to it by redirects and canonical links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamflow.llm.components import connected_components
from spamflow.sources.tables import read_table

#: (verdict, host, path): a rule fits the host, its subdomains and every path that starts with its own.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
         ("allow", "org", "/fr/")]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The host of a URL with A-Z lower-cased; empty without ``://`` or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path of a URL up to its query or fragment; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest fitting rule as a struct (verdict, rule), or null.  Of equally long ones an allow rule wins."""
    fits = []
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[0])):
        inside = (host == rule_host) | host.endswith(f".{rule_host}")
        found = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + rule_path).alias("rule"))
        fits.append(F.when(inside & path.startswith(rule_path), found))
    return F.coalesce(*fits, F.lit(None))


def canonical_address(url: Column) -> Column:
    """The address that sites redirect a URL's usual variants to.

    Scheme, ``www.`` and ``m.`` prefixes, fragments, tracking parameters, a closing slash and an ``.html``
    ending do not tell pages apart; other parameters do.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"^(utm_\w+|ref|fbclid|gclid)(=|$)")), "&")
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    path = F.regexp_replace(path_of(url), r"(/|\.html?)$", "")
    return F.concat(F.lit("https://"), host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def plain_address(url: Column) -> Column:
    """A URL without what never tells pages apart: scheme, case of the host and fragment."""
    return F.concat(F.lit("https://"), host_of(url), path_of(url), F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1))


def _without_dots(path: Column) -> Column:
    """A path whose ``.`` and ``..`` parts are carried out."""
    return F.array_join(F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), lambda done, part: F.when(
        part == ".", done).when(part == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(
        F.concat(done, F.array(part)))), "/")


def resolved(page: Column, target: Column) -> Column:
    """The address that a link on a page leads to; null if it has a scheme without ``://``, as mail links have."""
    site = F.concat(F.lit("https://"), host_of(page))
    folder = F.concat(F.lit("/"), F.regexp_replace(path_of(page), r"^/|[^/]*$", ""))
    whole = F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(target.rlike(r"^[^:]*://"), target)).when(
        target.startswith("//"), F.concat(F.lit("https:"), target)).when(
        target.startswith("/"), F.concat(site, target)).when(
        target.startswith("#"), page).when(
        target.startswith("?"), F.concat(site, path_of(page), target)).otherwise(F.concat(site, folder, target))
    return F.when(whole.isNotNull(), F.concat(
        F.lit("https://"), host_of(whole), _without_dots(path_of(whole)), F.regexp_extract(whole, r"(?s)[?#].*$", 0)))


def page_links(pages: DataFrame, usual_variants: bool = False) -> DataFrame:
    """Alias edges (a, b) of pages: ``rel=canonical`` links and refresh redirects in the HTML.

    Relative targets are resolved against the page's address.  With ``usual_variants``, URLs that sites usually redirect
    to one address (see :func:`canonical_address`) are aliases too, although no link says so.  Pages with a null URL or
    one without ``://`` have no edges.
    """
    address = canonical_address if usual_variants else plain_address
    url, html = F.col("url"), F.col("html")
    canonical = F.when(F.lower(html).contains("canonical"), F.coalesce(
        F.nullif(F.regexp_extract(html, r"""(?is)<link\b[^>]*\brel=["']?canonical["']?[^>]*\bhref=["']?([^"'\s>]+)""", 1), F.lit("")),
        F.nullif(F.regexp_extract(html, r"""(?is)<link\b[^>]*\bhref=["']?([^"'\s>]+)["']?[^>]*\brel=["']?canonical\b""", 1), F.lit(""))))
    refresh = F.when(F.lower(html).contains("refresh"), F.nullif(F.regexp_extract(
        html, r"""(?is)<meta\b[^>]*\bhttp-equiv=["']?refresh["']?[^>]*\burl=["']?([^"'\s>]+)""", 1), F.lit("")))
    target = F.explode(F.array_compact(F.array(canonical, refresh)))
    usable = pages.where(url.contains("://"))
    found = usable.select("url", target.alias("target")).select("url", resolved(url, F.col("target")).alias("target"))
    linked = found.where(F.col("target").isNotNull())
    return usable.select(url.alias("a"), address(url).alias("b")).union(
        linked.select(address(url), address(F.col("target"))))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Give every page a verdict: its own rule's, else that of the rules on its aliases, else allow.

    ``links`` holds alias edges (a, b) between URLs.  Among a page's aliases one explicit allow outweighs any
    block.  Adds ``host``, ``path``, ``rule`` (null without one) and ``verdict`` to the columns of ``pages``;
    columns of these names are replaced.  Rows with a null URL have empty host and path and are allowed.
    """
    classes = connected_components(links)
    own = matching_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"]
    spread = classes.groupBy("component").agg(
        F.max(own == "allow").alias("allowed"), F.max(own == "block").alias("blocked"))
    aliases = classes.join(spread.where("blocked and not coalesce(allowed, false)"), "component").select(
        F.col("node").alias("_url"), F.lit("block").alias("_inherited"))
    judged = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    judged = judged.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.join(aliases, judged["url"] == aliases["_url"], "left")
    return judged.withColumns({
        "rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", "_inherited", F.lit("allow")),
    }).drop("_rule", "_url", "_inherited")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    pages = read_table(spark, root, "pages")
    return judge_urls(pages.select("page_id", "url"), page_links(pages)).select(
        "page_id", "host", "path", "rule", "verdict")
