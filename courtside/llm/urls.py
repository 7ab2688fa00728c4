"""URL filter: rules for hosts and paths, and a logistic regression where no rule applies.

The model reads hashed character n-grams of the host and of the path and is fitted on a small
table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 14
GRAMS = (3, 4)

#: Invented addresses of pages that a text corpus should hold. Paths of both lists are alike where they say nothing.
WANTED_URLS = [
    "https://www.dailynews.example/en/450", "https://library.example/catalogue/history", "http://blog.gardening.example/tomatoes/",
    "https://university.example/physics/lectures/waves.html", "https://www.recipes.example/en/12.html", "https://museum.example/exhibitions/glass",
    "https://docs.software.example/manual/install.html", "https://m.weather.example/de/97", "https://forum.cycling.example/threads/repair",
    "https://www.cityhall.example/services/water", "https://encyclopedia.example/wiki/River", "https://www.travelnotes.example/fr/123",
    "https://science.example/articles/cells?page=2", "http://school.example/news/388.html", "https://www.theatre.example/es/61",
    "https://blog.letters.example/en/853/", "https://hospital.example/patients/advice", "https://www.football.example/results/9",
    "https://books.example/reviews/671", "https://m.radio.example/en/205", "https://www.farmers.example/market/533",
    "https://parliament.example/debates/25", "https://music.example/fr/744.html", "https://www.engineering.example/bridges/12.html",
]

#: Invented addresses of pages that it should not hold.
UNWANTED_URLS = [
    "http://cheap-pills.example/buy/now", "https://www.casino-bonus.example/en/450", "http://spam-links.example/en/12.html",
    "https://adult-cams.example/de/97", "http://www.free-downloads-crack.example/keygen", "https://replica-watches.example/sale",
    "http://payday-loans.example/fr/123", "https://click-bait-farm.example/en/853/", "http://win-prize.example/claim",
    "https://poker-online.example/casino/join", "http://www.discount-pills.example/es/61", "https://malware-update.example/setup.exe",
    "http://link-farm.example/news/388.html", "https://www.xxx-video.example/en/205", "http://cheap-viagra.example/pills/order",
    "https://seo-spam.example/articles/9", "http://torrent-crack.example/full-version", "https://bonus-slots.example/results/671",
    "http://www.weight-loss-pills.example/reviews/533", "https://phishing-login.example/verify-account", "http://ad-farm.example/fr/744.html",
    "https://betting-tips.example/en/25", "http://cheap-replica.example/bags/buy-now", "https://adult-chat.example/threads/12",
]


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The default training table: ``url`` and ``label`` (1: unwanted)."""
    return spark.createDataFrame([(u, 0.0) for u in WANTED_URLS] + [(u, 1.0) for u in UNWANTED_URLS], "url string, label double")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) after the first ``://``, and path up to a query or fragment; else both empty."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return _ascii_lower(part(1)), part(2)


def _grams(text: Column, tag: str) -> Column:
    """Character n-grams of a text between two marks, each tagged with the part of the URL it comes from."""
    marked = F.concat(F.lit("^"), text, F.lit("$"))
    of_size = lambda n: F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(text) + 3 - n, F.lit(1))), lambda i: F.concat(F.lit(f"{tag}:"), F.substring(marked, i, F.lit(n))))
    return F.concat(*[of_size(n) for n in GRAMS])


def _featured(frame: DataFrame) -> DataFrame:
    """With ``features``: hashed n-grams of columns ``host`` and ``path``."""
    terms = frame.withColumn("grams", F.concat(_grams(F.col("host"), "host"), _grams(F.col("path"), "path")))
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True).transform(terms)


def fit(labelled: DataFrame) -> LogisticRegressionModel:
    """The model for a small table of ``url`` and ``label`` (1: unwanted), fitted in one task."""
    host, path = host_and_path(F.col("url"))
    training = _featured(labelled.select(host.alias("host"), path.alias("path"), "label")).select("features", "label").coalesce(1)
    return LogisticRegression(regParam=0.02, maxIter=50, standardization=False).fit(training)


def _rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as (rule, verdict), or null. A rule holds for its host and all subdomains."""
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = lambda h, p: ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
    return F.coalesce(*[F.when(fits(h, p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in ordered], F.lit(None).cast("struct<rule:string,verdict:string>"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], labelled: DataFrame | None = None) -> DataFrame:
    """Per row: ``page_id``, ``host``, ``path``, ``rule``, ``unwanted`` (the model's probability) and ``verdict``.

    ``rules`` are (host, path prefix, verdict). The longest fitting one decides; without one, a page is blocked if ``unwanted`` exceeds
    a half. A null URL or one without ``://`` has an empty host and path; the model has
    nothing against it. Repeated rows get equal answers.
    """
    model = fit(labelled_urls(pages.sparkSession) if labelled is None else labelled)
    host, path = host_and_path(F.col("url"))
    parts = _featured(pages.select("page_id", host.alias("host"), path.alias("path")))
    scored = model.transform(parts).withColumn("unwanted", F.when(F.col("host") == "", 0.0).otherwise(vector_to_array("probability")[1]))
    by_rule = _rule(F.col("host"), F.col("path"), rules)
    return scored.withColumn("by_rule", by_rule).select(
        "page_id", "host", "path", F.col("by_rule.rule").alias("rule"), "unwanted",
        F.coalesce("by_rule.verdict", F.when(F.col("unwanted") > 0.5, "block").otherwise("allow")).alias("verdict"),
    )
