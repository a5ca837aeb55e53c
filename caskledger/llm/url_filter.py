"""Judge page addresses by many pattern rules without running every pattern on every address.

Each rule is filed under the rarest of its literal tokens. The tokens of an address fetch the
rules filed under them, and only those run their regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caskledger.llm.storage import small, stored

#: Site rules (verdict, host and path): they hold for the host and its subdomains.
SITE_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Words that mark a host as one of a kind that is not wanted, where they stand between other
#: characters than letters and digits.
HOST_WORDS = {
    "gambling": "casino casinos onlinecasino poker roulette blackjack baccarat jackpot jackpots slots bet bets betting "
                "sportsbet sportsbetting sportsbook sportsbooks bookmaker bookmakers bookie bookies gambling gamble wager "
                "wagering lotto lottery togel bet365 betway bwin pokerstars unibet",
    "adult": "porn porno pornos pornhub xxx sex sexcam sexcams sexy nude nudes naked hentai milf escort escorts camgirl "
             "camgirls livecams erotic erotica erotik nsfw xvideos xnxx xhamster redtube youporn chaturbate",
    "pharmacy": "pills viagra cialis levitra sildenafil tadalafil kamagra xanax valium tramadol oxycontin phentermine "
                "modafinil steroids onlinepharmacy canadianpharmacy",
    "spam": "spammer spammers linkfarm linkfarms backlinks replicas getrich getrichquick freemoney clickbait "
            "paydayloan paydayloans warez keygen keygens",
    "advertising": "adserver adservers adservice adserving adnetwork adsystem doubleclick googlesyndication "
                   "googleadservices adnxs adsterra popads popunder popunders propellerads taboola outbrain criteo",
}
#: Patterns over the lower-cased host and path that mark unwanted pages. Before each stand tokens
#: that every address it fits holds whole, between other characters than letters and digits.
PATTERN_RULES = (
    ("ads track", r"(^|[.-])ads-track\."),
    ("ad", r"^ad\."),
    ("ads", r"^ads\."),
    ("banner ads", r"/banner[-_]ads/"),
    ("popunder", r"/popunder[./-]"),
    ("tracking", r"/tracking/pixel"),
    # Not schools for adults, nor those who fight spam.
    ("adult", r"^([^/]*[.-])?adult([.-](?!education|learning|learners|literacy|care|social|school)|/|$)"),
    ("spam", r"^([^/]*[.-])?(?<!anti-|stop-|no-)spam([.-](?!filter|protection|blocker|report)|/|$)"),
    *((word, rf"^([^/]*[^a-z0-9/])?{word}([^a-z0-9]|$)") for words in HOST_WORDS.values() for word in words.split()),
)


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of an address; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(rest, r"(?s)^[^/]*(/.*)$", 1)


def tokens(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda t: t != ""))


def site_rules(spark: SparkSession, rules=SITE_RULES) -> DataFrame:
    """Site rules as patterns over host and path. The last word of a path may go on in the
    address, so only what a separator ends counts as a literal token."""
    table = spark.createDataFrame(list(rules), "verdict string, rule string")
    host, path = F.substring_index("rule", "/", 1), F.expr("substring(rule, instr(rule, '/'))")
    quoted = lambda c: F.concat(F.lit("\\Q"), c, F.lit("\\E"))
    return table.select("rule", "verdict", F.lit(1).alias("site"),
                        tokens(F.regexp_replace("rule", "[a-zA-Z0-9]+$", "")).alias("tokens"),
                        F.concat(F.lit(r"^([^/]*\.)?"), quoted(host), quoted(path)).alias("pattern"))


def pattern_rules(spark: SparkSession, rules=PATTERN_RULES) -> DataFrame:
    table = spark.createDataFrame(list(rules), "tokens string, pattern string")
    return table.select(F.col("pattern").alias("rule"), F.lit("block").alias("verdict"),
                        F.lit(0).alias("site"), tokens(F.col("tokens")).alias("tokens"), "pattern")


def index_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """File each rule under that of its tokens which the fewest addresses hold, and a rule without
    any, such as one for a host in another script, under the empty token that every address has."""
    wanted = rules.select("rule", "site", F.explode("tokens").alias("token"))
    seen = (addresses.select(F.explode("tokens").alias("token"))
            .join(small(stored(wanted.select("token").distinct(), "tokens")), "token", "left_semi")
            .groupBy("token").count())
    ranked = Window.partitionBy("rule", "site").orderBy(F.coalesce("count", F.lit(0)), "token")
    rarest = (wanted.join(seen, "token", "left").withColumn("at", F.row_number().over(ranked))
              .where("at = 1").select("rule", "site", "token"))
    return rules.drop("tokens").join(rarest, ["rule", "site"], "left").fillna("", "token")


def judge_addresses(pages: DataFrame, site: DataFrame, patterns: DataFrame) -> DataFrame:
    """Verdicts for ``pages`` (page_id, url), a row for each row.

    The longest site rule that fits an address decides, and of equally long ones the first in
    order of text. Without one, an address is blocked if any pattern fits and allowed otherwise;
    ``pattern`` names the first that does. Equal addresses are judged once. A null address, or one
    without ``://``, has an empty host and path and is allowed.
    """
    host, path = address_parts(F.col("url"))
    addresses = (pages.select("url").where("url IS NOT NULL").distinct()
                 .select("url", host.alias("host"), path.alias("path"))
                 .withColumn("tokens", tokens(F.concat("host", "path"))))
    rules = site.unionByName(patterns)
    found = (addresses.select("url", F.concat("host", "path").alias("address"),
                              F.explode(F.array_append("tokens", F.lit(""))).alias("token"))
             .join(small(stored(index_rules(rules, addresses), "rules")), "token")
             .where(F.rlike(F.when(F.col("site") == 1, F.col("address")).otherwise(F.lower("address")), F.col("pattern"))))
    longest = F.struct(-F.length("rule"), "rule", "verdict")
    judged = found.groupBy("url").agg(
        F.min(F.when(F.col("site") == 1, longest)).alias("best"),
        F.min(F.when(F.col("site") == 0, F.col("rule"))).alias("pattern"))
    return pages.select("page_id", "url").join(judged, "url", "left").select(
        "page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.when(F.col("pattern").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("best").isNull(), F.col("pattern")).alias("pattern"))
