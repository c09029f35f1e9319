"""URL filter: host and path rules first, a learned judgement for every other URL.

Rules cover a host with all its subdomains and a path prefix; the longest fitting rule
wins. URLs without a rule are judged by logistic regression on hashed character trigrams
of host and path, trained from the small labelled table below. Everything runs as column
expressions and Spark ML stages inside the JVM, so a page costs one narrow scan and no
shuffle.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (rule, verdict): host, then path from its first slash.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

# What unwanted sites are named after: gambling, drugs, loans and scams, adult content, advertising, piracy, counterfeits.
UNWANTED_SUBJECTS = """
casino poker roulette blackjack slots jackpot betting sportsbet bingo lottery gambling viagra cialis pills pharmacy
steroids dietpills painkillers payday loans cashadvance quickcredit getrich makemoney doubler forexprofit giveaway
winprize freegift porn xxx sexcams escorts nudes hookup adultdating milf adserver adclick popups tracker banners
spam linkfarm backlinks clickbait torrent warez cracked keygen serials piracy nulled replica knockoff fakewatches
miraclecure
""".split()
# What ordinary sites are named after.
WANTED_SUBJECTS = """
news library museum university school weather recipes gardening travel history science physics biology chemistry
mathematics medicine hospital cityhall government parliament statistics encyclopedia dictionary translation grammar
literature poetry novels authors publisher journal magazine newspaper radio theatre orchestra concert painting
photography architecture engineering electronics computing software programming database opensource documentation
forum community volunteers football cycling hiking swimming railway airport harbour bakery restaurant kitchen
furniture carpentry knitting sewing pottery astronomy geology climate forest river mountain island village
insurance banking savings pharmacology nursing dentist clinic bookshop clothing shoes hotel marketing accounting
""".split()
# Both kinds of site use these around the subject, so they tell nothing.
NAMINGS = ["{}", "online-{}", "best{}", "{}-now", "free-{}", "my{}24", "cheap{}", "{}world"]
# Surroundings that every name is trained with, as (before the name, after it, path).
SURROUNDINGS = [
    ("", ".example.com", "/"), ("www.", ".example.org", "/en/120.html"), ("blog.", ".example.com", "/de/7"),
    ("m.", ".example.net", "/fr/342"), ("", ".example.org", "/es/81/"), ("www.", ".example.net", "/archive/2021"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower-cased) and path of a URL; both empty without ``://`` or for null."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, r"://([^/?#]*)", 1), upper, lower)
    return host, F.regexp_extract(text, r"://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]] = RULES) -> Column:
    """(rule, verdict) of the longest rule that covers the URL, null without one.

    The rule list becomes one expression, so it should stay at some hundred rules.
    """
    choice: Column | None = None
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, rest = rule.partition("/")
        covers = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        choice = F.when(covers, value) if choice is None else choice.when(covers, value)
    return choice if choice is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def with_trigrams(urls: DataFrame) -> DataFrame:
    """Add hashed trigram features of host and path; the host's ends are marked."""
    text = F.concat(F.lit("<"), F.col("host"), F.lit(">"), F.col("path"))
    # One pass: every character is matched alone, looking at the three from there on.
    grams = F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), F.lit(1))
    return HashingTF(numFeatures=1 << 14, binary=True, inputCol="grams", outputCol="features").transform(urls.withColumn("grams", grams))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The training table: every subject in each naming and surrounding; label 1 is unwanted."""
    subjects = [(s, 1.0) for s in UNWANTED_SUBJECTS] + [(s, 0.0) for s in WANTED_SUBJECTS]
    names = [(naming.format(subject), label) for subject, label in subjects for naming in NAMINGS]
    rows = [(before + name + after, path, label) for name, label in names for before, after, path in SURROUNDINGS]
    return spark.createDataFrame(rows, "host string, path string, label double")


def train_url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the model on (host, path, label). A wrongly blocked site costs more than a missed one, so it blocks only from 0.7 on."""
    return LogisticRegression(maxIter=30, regParam=0.01, threshold=0.7).fit(with_trigrams(labelled).select("features", "label"))


def judge_urls(pages: DataFrame, model: LogisticRegressionModel, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Judge every page's url: page_id, host, path, rule, verdict.

    Null urls and urls without ``://`` have an empty host and path and are left to the model,
    which judges only what it sees. Repeated rows are judged alike; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("ruled", matching_rule(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return model.transform(with_trigrams(parts)).select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"), F.coalesce("ruled.verdict", learned).alias("verdict")
    )
