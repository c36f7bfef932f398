"""Reports that help to decide what to target: terms inside keyword phrases, phrases bid on twice, ads that draw clicks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.plans.performance import keyword_normal_form, ratio, total, unique_rows

LONGEST_TERM = 3
#: Two-sided 5 per cent limit of the standard normal distribution.
SIGNIFICANT_Z = 1.96


def phrase_words(phrase: str | Column) -> Column:
    """The lower-case words of a keyword phrase without minus words, quotes, brackets and operators."""
    words = F.split(F.lower(phrase), r"(?U)\s+")
    plain = F.transform(F.filter(words, lambda w: ~w.startswith("-")), lambda w: F.regexp_replace(w, r'["\[\]!+]', ""))
    return F.filter(plain, lambda w: w != "")


def terms(words: Column) -> Column:
    """The distinct sequences of one to ``LONGEST_TERM`` words."""
    starts = F.transform(words, lambda _, i: i + 1)

    def of(size: int) -> Column:
        whole = F.filter(starts, lambda i: i + size - 1 <= F.size(words))
        return F.transform(whole, lambda i: F.array_join(F.slice(words, i, F.lit(size)), " "))

    runs = [of(size) for size in range(1, LONGEST_TERM + 1)]
    return F.array_distinct(F.concat(*runs))


def keyword_term_performance(stats: DataFrame) -> DataFrame:
    """Performance of each word and short word sequence inside keyword phrases.

    A row counts once for each term of its phrase, however often the phrase repeats it.  Rows are summed per phrase
    before phrases are taken apart, so a phrase with many rows is taken apart once.
    """
    measures = ("Impressions", "Clicks", "Cost", "Conversions")
    keywords = unique_rows(stats).where((F.col("CriterionType") == "KEYWORD") & F.col("Criterion").isNotNull())
    phrases = keywords.groupBy("Criterion").agg(*[total(m).alias(m.lower()) for m in measures])
    split = phrases.withColumn("words", phrase_words("Criterion"))
    exploded = split.select(F.explode(terms(F.col("words"))).alias("term"), *[m.lower() for m in measures])
    summed = exploded.groupBy("term").agg(*[total(m.lower()).alias(m.lower()) for m in measures])
    return summed.select(
        "term", F.size(F.split("term", " ")).alias("words"), "impressions", "clicks", "cost", "conversions",
        (ratio(F.col("cost"), F.col("conversions")) / 1_000_000).alias("cost_per_conversion"),
    )


def competing_keywords(stats: DataFrame, clients: DataFrame) -> DataFrame:
    """Search phrases that one client targets from several ad groups on the same day.

    ``clients`` gives the ``client_login`` of each ``campaign_id``.  Rows are summed per day and ad group first, and
    overlaps are looked for within a day, so a phrase used everywhere is spread over its days.
    """
    shown = (F.col("AdNetworkType") == "SEARCH") & (F.col("CriterionType") == "KEYWORD") & (F.col("Impressions") > 0)
    rows = unique_rows(stats).where(shown & F.col("Criterion").isNotNull() & F.col("AdGroupId").isNotNull())
    owner = clients.select(F.col("campaign_id").alias("CampaignId"), "client_login")
    phrase = ["client_login", "criterion"]
    groups = (
        rows.join(owner, "CampaignId")
        .groupBy("client_login", keyword_normal_form("Criterion").alias("criterion"), "Date", "AdGroupId")
        .agg(total("Clicks").alias("clicks"), total("Cost").alias("cost"))
    )
    day = Window.partitionBy(*phrase, "Date")
    overlaps = groups.withColumn("several", F.min("AdGroupId").over(day) != F.max("AdGroupId").over(day)).where("several")
    return overlaps.groupBy(*phrase).agg(
        F.countDistinct("Date").alias("overlap_days"), F.array_sort(F.collect_set("AdGroupId")).alias("ad_groups"),
        total("clicks").alias("clicks"), total("cost").alias("cost"),
    )


def cross_negative_keywords(stats: DataFrame) -> DataFrame:
    """For each general phrase of a campaign, the words that would leave searches to its more specific phrases.

    A word is such a negative if the campaign also has the phrase with just this word added, and that phrase excludes
    nothing that the general one does not.  Each specific phrase looks up the phrases that lack one of its words, so
    phrases are never compared pair by pair.  Phrases with quotes, brackets or ``!`` match only certain word forms or
    orders and are left out.
    """
    phrase = keyword_normal_form("Criterion").alias("criterion")
    keywords = stats.where("CriterionType = 'KEYWORD' AND CampaignId IS NOT NULL AND Criterion IS NOT NULL").select("CampaignId", phrase).distinct()
    parts = F.split("criterion", " ")
    words = F.transform(F.filter(parts, lambda p: ~p.startswith("-")), lambda p: F.replace(p, F.lit("+"), F.lit("")))
    minus = F.transform(F.filter(parts, lambda p: p.startswith("-")), lambda p: F.ltrim(p, F.lit("-")))
    sets = [F.array_sort(F.array_distinct(F.filter(a, lambda w: w != ""))).alias(n) for a, n in ((words, "words"), (minus, "minus"))]
    phrases = keywords.where(~F.col("criterion").rlike(r'["\[\]!]')).select("CampaignId", "criterion", *sets).where(F.size("words") > 0)
    # Phrases that differ only in order or repetition are one here.
    specific = phrases.where(F.size("words") > 1).select("CampaignId", "words", F.col("minus").alias("excluded")).distinct()
    specific = specific.select("CampaignId", "words", "excluded", F.explode("words").alias("negative"))
    specific = specific.select("CampaignId", F.array_remove("words", F.col("negative")).alias("words"), "excluded", "negative")
    found = phrases.join(specific, ["CampaignId", "words"]).where(
        ~F.array_contains("minus", F.col("negative")) & (F.size(F.array_except("excluded", "minus")) == 0)
    )
    return found.groupBy("CampaignId", "criterion").agg(F.array_sort(F.collect_set("negative")).alias("negatives"))


def ad_ctr_test(stats: DataFrame) -> DataFrame:
    """Each ad's click rate against that of the other ads of its group and network, by a two-proportion z-test."""
    complete = F.col("AdGroupId").isNotNull() & F.col("AdId").isNotNull() & F.col("Impressions").isNotNull() & F.col("Clicks").isNotNull()
    ads = unique_rows(stats).where(complete).groupBy("AdGroupId", F.col("AdNetworkType").alias("network"), "AdId").agg(
        total("Impressions").alias("impressions"), total("Clicks").alias("clicks")
    )
    group = Window.partitionBy("AdGroupId", "network")
    rest = ads.select(
        "*", (F.sum("impressions").over(group) - F.col("impressions")).alias("n2"), (F.sum("clicks").over(group) - F.col("clicks")).alias("x2")
    ).where("impressions > 0 AND n2 > 0")
    n1, x1, n2, x2 = F.col("impressions"), F.col("clicks"), F.col("n2"), F.col("x2")
    rated = rest.select("*", (x1 / n1).alias("ctr"), (x2 / n2).alias("rest_ctr"), ((x1 + x2) / (n1 + n2)).alias("p"))
    p = F.col("p")
    z = F.when((p > 0) & (p < 1), (F.col("ctr") - F.col("rest_ctr")) / F.sqrt(p * (1 - p) * (1 / n1 + 1 / n2)))
    verdict = F.when(F.col("z") >= SIGNIFICANT_Z, "better").when(F.col("z") <= -SIGNIFICANT_Z, "worse").otherwise("open")
    return rated.withColumn("z", z).select("AdGroupId", "network", "AdId", "impressions", "clicks", "ctr", "rest_ctr", "z", verdict.alias("verdict"))


# --- the same reports in DuckDB SQL, used by the tests ------------------------

KEYWORD_TERM_PERFORMANCE_SQL = r"""
WITH k AS (
  SELECT Impressions, Clicks, Cost, Conversions,
         list_filter(list_transform(list_filter(regexp_split_to_array(lower(Criterion), '[\s\x0B\x{85}\pZ]+'), lambda w: NOT starts_with(w, '-')),
                                    lambda w: regexp_replace(w, '["\[\]!+]', '', 'g')), lambda w: w <> '') AS w
  FROM (SELECT DISTINCT * FROM ad_stats) WHERE CriterionType = 'KEYWORD' AND Criterion IS NOT NULL),
t AS (
  SELECT Impressions, Clicks, Cost, Conversions, unnest(list_distinct(flatten(list_transform([1, 2, 3],
         lambda n: list_transform(range(1, len(w) - n + 2), lambda i: array_to_string(w[i:i + n - 1], ' ')))))) AS term FROM k)
SELECT term, len(string_split(term, ' '))::INT AS words, coalesce(sum(Impressions), 0)::BIGINT AS impressions, coalesce(sum(Clicks), 0)::BIGINT AS clicks,
       coalesce(sum(Cost), 0)::BIGINT AS cost, coalesce(sum(Conversions), 0)::BIGINT AS conversions,
       CASE WHEN coalesce(sum(Conversions), 0) <> 0 THEN coalesce(sum(Cost), 0)::DOUBLE / sum(Conversions) / 1000000 END AS cost_per_conversion
FROM t GROUP BY term
"""

COMPETING_KEYWORDS_SQL = r"""
WITH r AS (
  SELECT client_login, trim(regexp_replace(lower(Criterion), '\s+', ' ', 'g')) AS criterion, Date, AdGroupId, Clicks, Cost
  FROM (SELECT DISTINCT * FROM ad_stats) JOIN campaign_clients ON campaign_id = CampaignId
  WHERE AdNetworkType = 'SEARCH' AND CriterionType = 'KEYWORD' AND Impressions > 0 AND Criterion IS NOT NULL AND AdGroupId IS NOT NULL),
d AS (SELECT client_login, criterion, Date FROM r GROUP BY ALL HAVING count(DISTINCT AdGroupId) >= 2)
SELECT client_login, criterion, count(DISTINCT Date)::BIGINT AS overlap_days, list_sort(list(DISTINCT AdGroupId)) AS ad_groups,
       coalesce(sum(Clicks), 0)::BIGINT AS clicks, coalesce(sum(Cost), 0)::BIGINT AS cost
FROM r JOIN d USING (client_login, criterion, Date) GROUP BY 1, 2
"""

CROSS_NEGATIVE_KEYWORDS_SQL = r"""
WITH k AS (
  SELECT DISTINCT CampaignId, trim(regexp_replace(lower(Criterion), '\s+', ' ', 'g')) AS criterion
  FROM ad_stats WHERE CriterionType = 'KEYWORD' AND CampaignId IS NOT NULL AND Criterion IS NOT NULL),
p AS (
  SELECT CampaignId, criterion, string_split(criterion, ' ') AS parts,
         list_distinct(list_filter(list_transform(list_filter(parts, lambda x: NOT starts_with(x, '-')), lambda x: replace(x, '+', '')), lambda x: x <> '')) AS w,
         list_distinct(list_filter(list_transform(list_filter(parts, lambda x: starts_with(x, '-')), lambda x: ltrim(x, '-')), lambda x: x <> '')) AS m
  FROM k WHERE NOT regexp_matches(criterion, '["\[\]!]') AND len(w) > 0),
n AS (
  SELECT p.CampaignId, p.criterion, p.m, list_filter(q.w, lambda x: NOT list_contains(p.w, x))[1] AS negative
  FROM p JOIN p q ON p.CampaignId = q.CampaignId AND len(q.w) = len(p.w) + 1 AND list_has_all(q.w, p.w) AND list_has_all(p.m, q.m))
SELECT CampaignId, criterion, list_sort(list(DISTINCT negative)) AS negatives FROM n WHERE NOT list_contains(m, negative) GROUP BY ALL
"""

AD_CTR_TEST_SQL = """
WITH a AS (
  SELECT AdGroupId, AdNetworkType AS network, AdId, sum(Impressions)::BIGINT AS n1, sum(Clicks)::BIGINT AS x1
  FROM (SELECT DISTINCT * FROM ad_stats) WHERE AdGroupId IS NOT NULL AND AdId IS NOT NULL AND Impressions IS NOT NULL AND Clicks IS NOT NULL
  GROUP BY ALL),
g AS (SELECT AdGroupId, network, sum(n1) AS n, sum(x1) AS x FROM a GROUP BY ALL),
b AS (SELECT a.*, (n - n1)::DOUBLE AS n2, (x - x1)::DOUBLE AS x2, x::DOUBLE / n AS p FROM a JOIN g ON g.AdGroupId = a.AdGroupId AND g.network IS NOT DISTINCT FROM a.network
      WHERE n1 > 0 AND n - n1 > 0),
z AS (SELECT *, CASE WHEN p > 0 AND p < 1 THEN (x1 / n1 - x2 / n2) / sqrt(p * (1 - p) * (1 / n1 + 1 / n2)) END AS z FROM b)
SELECT AdGroupId, network, AdId, n1 AS impressions, x1 AS clicks, x1 / n1 AS ctr, x2 / n2 AS rest_ctr, z,
       CASE WHEN z >= 1.96 THEN 'better' WHEN z <= -1.96 THEN 'worse' ELSE 'open' END AS verdict
FROM z
"""
