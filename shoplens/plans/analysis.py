"""Jobs for funnels, retention, RFM, clusters and business metrics.

Jobs whose answer depends only on distinct values (users, sessions, days)
read the parsed raw rows; jobs that count or sum rows read the deduplicated
detail rows. Both give the detail table's answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import clean as C
from shoplens.operators import cluster as K
from shoplens.operators import funnel as FN
from shoplens.operators import metrics as M
from shoplens.operators import profile as P
from shoplens.operators import quality as Q
from shoplens.operators import retention as R
from shoplens.operators import rfm as RF
from shoplens.plans.common import (
    buyer_metrics,
    detail_events,
    parsed_events,
    raw_events,
    rfm_table,
    with_detail,
    write_table,
)
from shoplens.plans.marts import ACTIVE_DAYS_SQL, RFM_MART_SQL, RFM_METRICS_SQL_BODY, RFM_SCORES_SQL_BODY

# ---------------------------------------------------------------- funnels


def top_brands(spark: SparkSession, root: str) -> DataFrame:
    """The 20 non-NULL brands with the most detail rows."""
    return FN.top_brands(detail_events(spark, root), 20)


TOP_BRANDS_SQL = with_detail(
    "SELECT brand, count(*) AS cnt FROM detail WHERE brand IS NOT NULL GROUP BY brand ORDER BY cnt DESC, brand LIMIT 20"
)


def brand_counts(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows per brand value, the NULL group included."""
    return P.key_counts(detail_events(spark, root), "brand")


BRAND_COUNTS_SQL = with_detail("SELECT brand, count(*) AS cnt FROM detail GROUP BY brand")


def salted_brand_counts(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows per brand counted in two stages over 10 salt values."""
    return P.salted_counts(detail_events(spark, root), "brand", 10)


SALTED_BRAND_COUNTS_SQL = BRAND_COUNTS_SQL


def funnel_global(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions and users per event type."""
    return FN.funnel_global(parsed_events(spark, root))


FUNNEL_GLOBAL_SQL = with_detail(
    "SELECT event_type, count(DISTINCT user_session) AS session_count, count(DISTINCT user_id) AS user_count FROM detail GROUP BY event_type"
)


def funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions and users per day and event type."""
    return FN.funnel_daily(parsed_events(spark, root))


FUNNEL_DAILY_SQL = with_detail(
    "SELECT event_type, count(DISTINCT user_session) AS session_count, count(DISTINCT user_id) AS user_count, dt FROM detail GROUP BY dt, event_type"
)


def funnel_brand(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions and users per event type for the 20 busiest brands."""
    top = FN.top_brands(detail_events(spark, root), 20)
    return FN.funnel_brand(parsed_events(spark, root), top=top)


FUNNEL_BRAND_SQL = with_detail(
    """
, top AS (SELECT brand FROM detail WHERE brand IS NOT NULL GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 20)
SELECT event_type, count(DISTINCT user_session) AS session_count, count(DISTINCT user_id) AS user_count, brand
FROM detail WHERE brand IN (SELECT brand FROM top) GROUP BY brand, event_type
"""
)


def funnel_category(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions and users per category code and event type."""
    return FN.funnel_category(parsed_events(spark, root))


FUNNEL_CATEGORY_SQL = with_detail(
    "SELECT event_type, count(DISTINCT user_session) AS session_count, count(DISTINCT user_id) AS user_count, category_code FROM detail GROUP BY category_code, event_type"
)


def funnel_rates(spark: SparkSession, root: str) -> DataFrame:
    """Session conversion rates view to cart to purchase over the whole table."""
    return FN.funnel_rates(parsed_events(spark, root), "user_session")


def _rates_sql(unit: str, names: tuple[str, str, str], by: str = "", where: str = "") -> str:
    v, c, p = names
    sel_by = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    return f"""
SELECT {sel_by}v AS {v}, c AS {c}, p AS {p},
  CASE WHEN v = 0 THEN NULL ELSE c::DOUBLE / v END AS view_to_cart,
  CASE WHEN c = 0 THEN NULL ELSE p::DOUBLE / c END AS cart_to_purchase,
  CASE WHEN v = 0 THEN NULL ELSE p::DOUBLE / v END AS view_to_purchase
FROM (
  SELECT {sel_by}
    count(DISTINCT CASE WHEN event_type = 'view' THEN {unit} END) AS v,
    count(DISTINCT CASE WHEN event_type = 'cart' THEN {unit} END) AS c,
    count(DISTINCT CASE WHEN event_type = 'purchase' THEN {unit} END) AS p
  FROM detail {where} {group}
) s
"""


FUNNEL_RATES_SQL = with_detail(_rates_sql("user_session", ("view_sessions", "cart_sessions", "purchase_sessions")))


def brand_conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Session conversion rates for each of the 20 busiest brands."""
    top = FN.top_brands(detail_events(spark, root), 20)
    return FN.brand_conversion_rates(parsed_events(spark, root), top=top)


BRAND_CONVERSION_RATES_SQL = with_detail(
    """
, top AS (SELECT brand FROM detail WHERE brand IS NOT NULL GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 20)
"""
    + _rates_sql(
        "user_session",
        ("view_sessions", "cart_sessions", "purchase_sessions"),
        by="brand",
        where="WHERE brand IN (SELECT brand FROM top)",
    )
)


def daily_conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per-day user conversion view to cart to purchase."""
    return FN.daily_conversion_rates(parsed_events(spark, root))


DAILY_CONVERSION_RATES_SQL = with_detail(_rates_sql("user_id", ("viewers", "carters", "buyers"), by="dt"))


def session_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Share of sessions with a purchase."""
    return FN.session_conversion(parsed_events(spark, root))


SESSION_CONVERSION_SQL = with_detail(
    """
SELECT count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_session END) AS purchase_sessions,
       count(DISTINCT user_session) AS total_sessions,
       CASE WHEN count(DISTINCT user_session) = 0 THEN NULL
            ELSE count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_session END)::DOUBLE / count(DISTINCT user_session) END AS conversion
FROM detail
"""
)


def funnel_steps(spark: SparkSession, root: str) -> DataFrame:
    """Ordered funnel: sessions that viewed, then carted, then bought."""
    return FN.funnel_steps(parsed_events(spark, root), "user_session", FN.DEFAULT_STEPS, ordered=True)


FUNNEL_STEPS_SQL = with_detail(
    """
, r AS (SELECT user_session, event_type, event_timestamp FROM detail
        WHERE user_session IS NOT NULL AND event_timestamp IS NOT NULL)
, s1 AS (SELECT user_session, min(event_timestamp) AS t FROM r WHERE event_type = 'view' GROUP BY user_session)
, s2 AS (SELECT r.user_session, min(r.event_timestamp) AS t FROM r JOIN s1 USING (user_session)
         WHERE r.event_type = 'cart' AND r.event_timestamp >= s1.t GROUP BY r.user_session)
, s3 AS (SELECT r.user_session, min(r.event_timestamp) AS t FROM r JOIN s2 USING (user_session)
         WHERE r.event_type = 'purchase' AND r.event_timestamp >= s2.t GROUP BY r.user_session)
SELECT 1 AS step_no, 'view' AS event_type, (SELECT count(*) FROM s1) AS reached
UNION ALL SELECT 2, 'cart', (SELECT count(*) FROM s2)
UNION ALL SELECT 3, 'purchase', (SELECT count(*) FROM s3)
"""
)

# ---------------------------------------------------------------- retention


def user_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Each user's first active day."""
    return R.user_cohorts(parsed_events(spark, root))


USER_COHORTS_SQL = with_detail(
    "SELECT user_id, min(dt) AS cohort_date FROM detail WHERE user_id IS NOT NULL AND dt IS NOT NULL GROUP BY user_id"
)


def activity_periods(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active user-days with cohort day and day offset."""
    return R.activity_periods(parsed_events(spark, root))


ACTIVITY_PERIODS_SQL = with_detail(
    ACTIVE_DAYS_SQL
    + "SELECT user_id, c.cohort_date, d.dt, CAST(d.dt - c.cohort_date AS INTEGER) AS period FROM days d JOIN coh c USING (user_id)"
)


def retention_n_day(spark: SparkSession, root: str) -> DataFrame:
    """Day-1, day-3 and day-7 retention rate of each daily cohort."""
    return R.retention_n_day(parsed_events(spark, root), (1, 3, 7))


def _n_day_sql(periods) -> str:
    vals = ", ".join(f"({n})" for n in periods)
    return (
        ACTIVE_DAYS_SQL
        + f"""
, last AS (SELECT max(dt) AS l FROM detail)
, grid AS (SELECT s.cohort_date, s.cohort_size, p.n AS period FROM sizes s, (VALUES {vals}) p(n))
, hits AS (
  SELECT c.cohort_date, CAST(d.dt - c.cohort_date AS INTEGER) AS period, count(*) AS k
  FROM days d JOIN coh c USING (user_id) GROUP BY 1, 2
)
, cells AS (
  SELECT g.cohort_date, g.cohort_size, CAST(g.period AS INTEGER) AS period,
    CASE WHEN g.cohort_date + g.period <= (SELECT l FROM last)
         THEN coalesce(h.k, 0)::DOUBLE / g.cohort_size END AS retention_rate
  FROM grid g LEFT JOIN hits h ON h.cohort_date = g.cohort_date AND h.period = g.period
)
"""
    )


RETENTION_N_DAY_SQL = with_detail(_n_day_sql((1, 3, 7)) + "SELECT cohort_date, period, retention_rate FROM cells")


def purchase_retention(spark: SparkSession, root: str) -> DataFrame:
    """Repeat-purchase retention by first purchase day."""
    return R.retention_by_action(parsed_events(spark, root), "purchase")


PURCHASE_RETENTION_SQL = with_detail(
    """
, days AS (SELECT DISTINCT user_id, dt FROM detail
           WHERE event_type = 'purchase' AND user_id IS NOT NULL AND dt IS NOT NULL)
, coh AS (SELECT user_id, min(dt) AS cohort_date FROM days GROUP BY user_id)
, sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM coh GROUP BY cohort_date)
SELECT c.cohort_date, CAST(d.dt - c.cohort_date AS INTEGER) AS period, count(*) AS retention_count,
       any_value(s.cohort_size) AS cohort_size
FROM days d JOIN coh c USING (user_id) JOIN sizes s USING (cohort_date)
GROUP BY 1, 2
"""
)


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention by ISO-week (Monday) cohorts and whole-week periods."""
    return R.retention_by_grain(parsed_events(spark, root), "week")


def _grain_sql(col: str, bucket: str, period: str) -> str:
    return f"""
, days AS (SELECT DISTINCT user_id, {bucket} AS b FROM detail WHERE user_id IS NOT NULL AND dt IS NOT NULL)
, coh AS (SELECT user_id, min(b) AS {col} FROM days GROUP BY user_id)
, sizes AS (SELECT {col}, count(*) AS cohort_size FROM coh GROUP BY {col})
SELECT c.{col}, CAST({period} AS INTEGER) AS period, count(*) AS retention_count, any_value(s.cohort_size) AS cohort_size
FROM days d JOIN coh c USING (user_id) JOIN sizes s USING ({col})
GROUP BY 1, 2
"""


WEEKLY_RETENTION_SQL = with_detail(
    _grain_sql("cohort_week", "CAST(date_trunc('week', dt) AS DATE)", "(d.b - c.cohort_week) // 7")
)


def monthly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention by calendar-month cohorts and whole-month periods."""
    return R.retention_by_grain(parsed_events(spark, root), "month")


MONTHLY_RETENTION_SQL = with_detail(
    _grain_sql(
        "cohort_month",
        "CAST(date_trunc('month', dt) AS DATE)",
        "(year(d.b) - year(c.cohort_month)) * 12 + month(d.b) - month(c.cohort_month)",
    )
)


RETENTION_MATRIX_PERIODS = (0, 1, 2, 3, 4, 5, 6, 7, 14, 30)


def retention_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Cohort-by-period retention rates, one row per daily cohort."""
    return R.retention_matrix(parsed_events(spark, root), RETENTION_MATRIX_PERIODS)


RETENTION_MATRIX_SQL = with_detail(
    _n_day_sql(RETENTION_MATRIX_PERIODS)
    + "SELECT cohort_date, cohort_size, "
    + ", ".join(f"max(CASE WHEN period = {n} THEN retention_rate END) AS d{n}" for n in RETENTION_MATRIX_PERIODS)
    + " FROM cells GROUP BY cohort_date, cohort_size"
)


def retention_pooled(spark: SparkSession, root: str) -> DataFrame:
    """Pooled retention per period, as the dashboard measure computes it."""
    return R.retention_pooled(R.retention_counts(parsed_events(spark, root)))


RETENTION_POOLED_SQL = with_detail(
    ACTIVE_DAYS_SQL
    + """
, ret AS (
  SELECT c.cohort_date, CAST(d.dt - c.cohort_date AS INTEGER) AS period, count(*) AS retention_count,
         any_value(s.cohort_size) AS cohort_size
  FROM days d JOIN coh c USING (user_id) JOIN sizes s USING (cohort_date) GROUP BY 1, 2
)
SELECT period, sum(retention_count)::BIGINT AS retention_count, sum(cohort_size)::BIGINT AS cohort_size,
       sum(retention_count)::DOUBLE / sum(cohort_size) AS pooled_rate
FROM ret GROUP BY period
"""
)

def view_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Daily retention with cohorts set by the first view and return by any activity."""
    return R.retention_by_action(parsed_events(spark, root), "view", R.ANY_ACTION)


VIEW_COHORT_RETENTION_SQL = with_detail(
    """
, v AS (SELECT user_id, min(dt) AS cohort_date FROM detail
        WHERE event_type = 'view' AND user_id IS NOT NULL AND dt IS NOT NULL GROUP BY user_id)
, days AS (SELECT DISTINCT user_id, dt FROM detail WHERE user_id IS NOT NULL AND dt IS NOT NULL)
, sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM v GROUP BY cohort_date)
SELECT v.cohort_date, CAST(d.dt - v.cohort_date AS INTEGER) AS period, count(*) AS retention_count,
       any_value(s.cohort_size) AS cohort_size
FROM days d JOIN v USING (user_id) JOIN sizes s USING (cohort_date)
WHERE d.dt >= v.cohort_date
GROUP BY 1, 2
"""
)


def brand_tier_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions and users per brand tier and event type.

    The tier comes from the brand directory by exact brand text; events of
    unknown brands, NULL brands or brands without a tier form the NULL tier.
    The directory is small and broadcast after its size check, so events
    are not shuffled for the join.
    """
    brands = spark.read.parquet(f"{root.rstrip('/')}/brand_directory.parquet")
    tiered = C.enrich_with_dimension(parsed_events(spark, root), brands, "brand", ["tier"])
    return FN.funnel_by(tiered, ["tier"])


BRAND_TIER_FUNNEL_SQL = with_detail(
    """
SELECT b.tier, d.event_type, count(DISTINCT d.user_session) AS session_count, count(DISTINCT d.user_id) AS user_count
FROM detail d LEFT JOIN brand_directory b ON b.brand = d.brand
GROUP BY b.tier, d.event_type
"""
)

def product_conversion_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Top 100 products by view-to-purchase session conversion (at least 5 viewing sessions)."""
    return FN.product_conversion_ranking(parsed_events(spark, root), min_views=5, n=100)


PRODUCT_CONVERSION_RANKING_SQL = with_detail(
    """
, c AS (
  SELECT product_id,
         count(DISTINCT CASE WHEN event_type = 'view' THEN user_session END) AS view_sessions,
         count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_session END) AS purchase_sessions
  FROM detail WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, view_sessions, purchase_sessions, purchase_sessions::DOUBLE / view_sessions AS conversion,
       CAST(row_number() OVER (ORDER BY purchase_sessions::DOUBLE / view_sessions DESC, view_sessions DESC, product_id) AS INTEGER) AS rank
FROM c WHERE view_sessions >= 5
QUALIFY rank <= 100
"""
)


def category_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions and users per top-level category and event type.

    The category comes from the category tree by ``category_id`` (the
    event's own code text is not used); its top level is the code's first
    dotted segment. Events whose id is not listed, or whose listed code is
    NULL, form the NULL category. The tree is a small dimension joined after
    a size check.
    """
    tree = spark.read.parquet(f"{root.rstrip('/')}/category_tree.parquet").select(
        "category_id", F.split_part(F.col("category_code"), F.lit("."), F.lit(1)).alias("top_category")
    )
    ev = C.enrich_with_dimension(parsed_events(spark, root), tree, "category_id", ["top_category"])
    return FN.funnel_by(ev, ["top_category"])


CATEGORY_FUNNEL_SQL = with_detail(
    """
SELECT split_part(t.category_code, '.', 1) AS top_category, d.event_type,
       count(DISTINCT d.user_session) AS session_count, count(DISTINCT d.user_id) AS user_count
FROM detail d LEFT JOIN category_tree t ON t.category_id = d.category_id
GROUP BY 1, 2
"""
)

def promo_day_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per listed product: session conversion on days priced at least 10% under list, against other days."""
    catalog = spark.read.parquet(f"{root.rstrip('/')}/product_catalog.parquet")
    return FN.promo_day_conversion(parsed_events(spark, root), catalog, 0.9)


PROMO_DAY_CONVERSION_SQL = with_detail(
    """
, r AS (
  SELECT d.product_id, d.dt, d.user_session, d.event_type, d.price, c.list_price
  FROM detail d JOIN product_catalog c ON c.product_id = d.product_id
  WHERE d.dt IS NOT NULL AND d.user_session IS NOT NULL AND c.list_price IS NOT NULL
)
, days AS (
  SELECT product_id, dt,
         min(CASE WHEN price > 0 AND NOT isnan(price) THEN price END) <= max(list_price) * 0.9 AS promo
  FROM r GROUP BY product_id, dt
)
, k AS (SELECT r.*, coalesce(days.promo, false) AS promo FROM r JOIN days USING (product_id, dt))
, c AS (
  SELECT product_id,
    count(DISTINCT CASE WHEN promo AND event_type = 'view' THEN user_session END) AS promo_view_sessions,
    count(DISTINCT CASE WHEN promo AND event_type = 'purchase' THEN user_session END) AS promo_purchase_sessions,
    count(DISTINCT CASE WHEN NOT promo AND event_type = 'view' THEN user_session END) AS regular_view_sessions,
    count(DISTINCT CASE WHEN NOT promo AND event_type = 'purchase' THEN user_session END) AS regular_purchase_sessions
  FROM k GROUP BY product_id
)
SELECT product_id, promo_view_sessions, promo_purchase_sessions,
  CASE WHEN promo_view_sessions = 0 THEN NULL ELSE promo_purchase_sessions::DOUBLE / promo_view_sessions END AS promo_conversion,
  regular_view_sessions, regular_purchase_sessions,
  CASE WHEN regular_view_sessions = 0 THEN NULL ELSE regular_purchase_sessions::DOUBLE / regular_view_sessions END AS regular_conversion
FROM c
"""
)


def cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    """Per day: carting sessions, those without a purchase that day, and their share."""
    return FN.cart_abandonment(parsed_events(spark, root))


CART_ABANDONMENT_SQL = with_detail(
    """
, s AS (
  SELECT dt, user_session, max(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) AS c,
         max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS p
  FROM detail WHERE user_session IS NOT NULL AND dt IS NOT NULL GROUP BY dt, user_session
)
SELECT dt, count(*) AS cart_sessions, count(*) FILTER (WHERE p = 0) AS abandoned_sessions,
       (count(*) FILTER (WHERE p = 0))::DOUBLE / count(*) AS abandonment_rate
FROM s WHERE c = 1 GROUP BY dt
"""
)

# ---------------------------------------------------------------- RFM and clusters


def rfm_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value per buyer."""
    return RF.rfm_metrics(detail_events(spark, root))


RFM_METRICS_SQL = with_detail(RFM_METRICS_SQL_BODY + "SELECT * FROM metrics")


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quintile scores per buyer, ties never split."""
    return RF.rfm_scores(buyer_metrics(spark, root))


RFM_SCORES_SQL = with_detail(
    RFM_METRICS_SQL_BODY + RFM_SCORES_SQL_BODY
    + "SELECT user_id, recency, frequency, monetary, r_score, f_score, m_score FROM scores"
)


def _rfm_mart(spark: SparkSession, root: str) -> DataFrame:
    return rfm_table(spark, root)


def segment_shares(spark: SparkSession, root: str) -> DataFrame:
    """Size, share and mean R, F and M of each RFM segment."""
    return RF.segment_shares(_rfm_mart(spark, root))


SEGMENT_SHARES_SQL = f"""
WITH mart AS ({RFM_MART_SQL})
SELECT rfm_segment, count(*) AS users, count(*)::DOUBLE / (SELECT count(*) FROM mart) AS share,
       avg(recency) AS avg_recency, avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary
FROM mart GROUP BY rfm_segment
"""


def repurchase_interval(spark: SparkSession, root: str) -> DataFrame:
    """Days between a buyer's consecutive purchase days, summarised per RFM segment."""
    return RF.repurchase_by_segment(_rfm_mart(spark, root), RF.purchase_gaps(parsed_events(spark, root)))


REPURCHASE_INTERVAL_SQL = with_detail(
    f"""
, mart AS ({RFM_MART_SQL})
, pdays AS (SELECT DISTINCT user_id, dt FROM detail
            WHERE event_type = 'purchase' AND user_id IS NOT NULL AND dt IS NOT NULL)
, g AS (SELECT user_id, dt - lag(dt) OVER (PARTITION BY user_id ORDER BY dt) AS gap FROM pdays)
, u AS (SELECT user_id, count(gap) AS n, sum(gap) AS s, min(gap) AS mn, max(gap) AS mx FROM g GROUP BY user_id)
SELECT m.rfm_segment, count(*) AS buyers, count(*) FILTER (WHERE u.n > 0) AS repeat_buyers,
       coalesce(sum(u.n), 0) AS gaps,
       CASE WHEN coalesce(sum(u.n), 0) = 0 THEN NULL ELSE sum(u.s)::DOUBLE / sum(u.n) END AS avg_gap_days,
       min(u.mn) AS min_gap_days, max(u.mx) AS max_gap_days
FROM mart m LEFT JOIN u ON u.user_id = m.user_id
GROUP BY m.rfm_segment
"""
)


def cluster_features(spark: SparkSession, root: str) -> DataFrame:
    """Log-transformed and scaled RFM features per buyer."""
    return K.cluster_features(_rfm_mart(spark, root))


CLUSTER_FEATURES_SQL = f"""
WITH mart AS ({RFM_MART_SQL}),
logs AS (
  SELECT user_id, ln(1 + recency) AS r_log, ln(1 + frequency) AS f_log,
         ln(1 + CASE WHEN monetary >= 0 THEN monetary ELSE 0 END) AS m_log
  FROM mart
),
sd AS (SELECT stddev_samp(r_log) AS r, stddev_samp(f_log) AS f, stddev_samp(m_log) AS m FROM logs)
SELECT user_id, r_log, f_log, m_log,
  CASE WHEN r_log IS NULL THEN NULL WHEN sd.r > 0 THEN r_log / sd.r ELSE 0.0 END AS r_scaled,
  CASE WHEN f_log IS NULL THEN NULL WHEN sd.f > 0 THEN f_log / sd.f ELSE 0.0 END AS f_scaled,
  CASE WHEN m_log IS NULL THEN NULL WHEN sd.m > 0 THEN m_log / sd.m ELSE 0.0 END AS m_scaled
FROM logs, sd
"""


def silhouette_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean silhouette of the RFM segment labelling in the scaled feature space."""
    feats = K.scale_features(K.rfm_log_features(_rfm_mart(spark, root)))
    pts = feats.select("rfm_segment", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in K.SCALED_COLUMNS])
    return K.silhouette(pts, "rfm_segment")


# Brute force over all pairs of buyers: the definition, not the shortcut.
SILHOUETTE_SCORE_SQL = f"""
WITH feats AS ({CLUSTER_FEATURES_SQL}),
mart AS ({RFM_MART_SQL}),
p AS (
  SELECT f.user_id, m.rfm_segment AS lab, coalesce(r_scaled, 0) AS x, coalesce(f_scaled, 0) AS y,
         coalesce(m_scaled, 0) AS z
  FROM feats f JOIN mart m ON f.user_id IS NOT DISTINCT FROM m.user_id
),
sizes AS (SELECT lab, count(*) AS n FROM p GROUP BY lab),
md AS (
  SELECT a.user_id, a.lab AS own, b.lab AS other,
         avg((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 + (a.z - b.z) ^ 2) AS d
  FROM p a, p b GROUP BY a.user_id, a.lab, b.lab
),
ab AS (
  SELECT user_id, own, max(CASE WHEN own = other THEN d END) AS a, min(CASE WHEN own <> other THEN d END) AS b
  FROM md GROUP BY user_id, own
),
s AS (
  SELECT CASE WHEN z.n <= 1 THEN 0.0 WHEN greatest(a, b) <= 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s
  FROM ab JOIN sizes z ON z.lab = ab.own
)
SELECT CASE WHEN (SELECT count(*) FROM sizes) < 2 THEN NULL ELSE avg(s) END AS silhouette FROM s
"""


def cluster_mart_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cluster labels of every buyer (not written)."""
    return K.kmeans_clusters(_rfm_mart(spark, root), 4, 42)


def cluster_mart(spark: SparkSession, root: str) -> DataFrame:
    """Write the cluster mart: four K-Means clusters of buyers (seed 42)."""
    return write_table(cluster_mart_rows(spark, root), "user_clusters")


def cluster_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Size, share and mean R, F and M of each K-Means cluster."""
    return K.segment_profiles(cluster_mart(spark, root), "prediction")


def kmeans_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Silhouette of K-Means fits for k = 2 to 6."""
    return K.kmeans_sweep(_rfm_mart(spark, root), range(2, 7), 42)


def kmeans_elbow(spark: SparkSession, root: str) -> DataFrame:
    """Within-cluster squared error for k = 2 to 6 and the elbow point."""
    return K.kmeans_elbow(_rfm_mart(spark, root), range(2, 7), 42)


# ---------------------------------------------------------------- metrics


def user_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Write the user-day summary table, one folder per day."""
    return write_table(M.user_daily_stats(detail_events(spark, root)), "user_daily_stats", ["dt"])


_GMV = "coalesce(CAST(sum(CASE WHEN event_type = 'purchase' AND NOT isnan(price) THEN CAST(price AS DECIMAL(28,2)) END) AS DOUBLE), 0.0)"

USER_DAILY_STATS_SQL = with_detail(
    f"""
SELECT dt, user_id, count(*) AS events, count(*) FILTER (WHERE event_type = 'view') AS views,
  count(*) FILTER (WHERE event_type = 'cart') AS carts, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  count(DISTINCT user_session) AS sessions, {_GMV} AS gmv
FROM detail WHERE dt IS NOT NULL GROUP BY dt, user_id
"""
)


def product_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Write the product-day summary table, one folder per day."""
    return write_table(M.product_daily_stats(C.clean_events_by(raw_events(spark, root), "dt", "product_id"), arranged=True), "product_daily_stats", ["dt"])


PRODUCT_DAILY_STATS_SQL = with_detail(
    f"""
SELECT dt, product_id, count(*) AS events, count(*) FILTER (WHERE event_type = 'view') AS views,
  count(*) FILTER (WHERE event_type = 'cart') AS carts, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  count(DISTINCT user_id) AS users, count(DISTINCT user_session) AS sessions, {_GMV} AS gmv
FROM detail WHERE dt IS NOT NULL GROUP BY dt, product_id
"""
)


def user_action_counts(spark: SparkSession, root: str) -> DataFrame:
    """Views and purchases per user."""
    return M.user_action_counts(detail_events(spark, root))


USER_ACTION_COUNTS_SQL = with_detail(
    """
SELECT user_id, count(*) FILTER (WHERE event_type = 'view') AS view_count,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
FROM detail GROUP BY user_id
"""
)


def core_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Headline users, sessions, page views, buyers and purchase value."""
    return M.core_metrics(detail_events(spark, root))


def daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Views and purchases per day."""
    return M.daily_trend(detail_events(spark, root))


DAILY_TREND_SQL = with_detail(
    """
SELECT dt, count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM detail GROUP BY dt
"""
)


def brand_sales_share(spark: SparkSession, root: str) -> DataFrame:
    """Purchase value per brand and its share of all purchase value."""
    return M.brand_sales_share(detail_events(spark, root))


BRAND_SALES_SHARE_SQL = with_detail(
    """
, b AS (
  SELECT brand, CAST(sum(CASE WHEN NOT isnan(price) THEN CAST(price AS DECIMAL(28,2)) END) AS DOUBLE) AS g
  FROM detail WHERE event_type = 'purchase' GROUP BY brand
)
, t AS (SELECT sum(g) AS total FROM b)
SELECT brand, coalesce(g, 0.0) AS gmv,
       CASE WHEN t.total = 0 OR t.total IS NULL THEN NULL ELSE coalesce(g, 0.0) / t.total END AS share
FROM b, t
"""
)


def hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Activity by UTC hour of day."""
    return M.hourly_traffic(detail_events(spark, root))


HOURLY_TRAFFIC_SQL = with_detail(
    """
SELECT CAST(hour(event_timestamp) AS INTEGER) AS hour, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  count(DISTINCT user_id) AS users, count(DISTINCT user_session) AS sessions
FROM detail WHERE event_timestamp IS NOT NULL GROUP BY 1
"""
)

# ---------------------------------------------------------------- checks


def reconcile_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Whether cleaning removed less than 0.1% of raw rows."""
    return Q.reconcile_row_counts(raw_events(spark, root), detail_events(spark, root), 0.001)


RECONCILE_ROW_COUNTS_SQL = with_detail(
    """
, o AS (SELECT CASE WHEN (SELECT count(*) FROM shop_events) = 0 THEN 0.0
   ELSE ((SELECT count(*) FROM shop_events) - (SELECT count(*) FROM detail))::DOUBLE / (SELECT count(*) FROM shop_events) END AS observed)
SELECT 'row_count_reconciled' AS check_name, observed, observed < 0.001 AS passed FROM o
"""
)


def detail_checks(spark: SparkSession, root: str) -> DataFrame:
    """Validation of the detail table before use."""
    return Q.detail_checks(detail_events(spark, root))


DETAIL_CHECKS_BODY = """
, dc AS (
  SELECT 'null_user_id' AS check_name, count(*) FILTER (WHERE user_id IS NULL)::DOUBLE AS observed FROM detail
  UNION ALL SELECT 'null_event_time', count(*) FILTER (WHERE event_time IS NULL) FROM detail
  UNION ALL SELECT 'null_event_type', count(*) FILTER (WHERE event_type IS NULL) FROM detail
  UNION ALL SELECT 'unknown_event_type', count(*) FILTER (WHERE event_type IS NOT NULL
      AND event_type NOT IN ('view', 'cart', 'purchase', 'remove_from_cart')) FROM detail
  UNION ALL SELECT 'unflagged_negative_price', count(*) FILTER (WHERE price < 0 AND NOT isnan(price) AND price_is_illegal = 0) FROM detail
  UNION ALL SELECT 'unparsed_event_time', count(*) FILTER (WHERE event_time IS NOT NULL AND event_timestamp IS NULL) FROM detail
  UNION ALL SELECT 'dt_out_of_range', count(*) FILTER (WHERE dt IS NOT NULL AND dt NOT BETWEEN DATE '2020-10-01' AND DATE '2021-01-31') FROM detail
)
"""

DETAIL_CHECKS_SQL = with_detail(DETAIL_CHECKS_BODY + "SELECT check_name, observed, observed = 0 AS passed FROM dc")


def metric_checks(spark: SparkSession, root: str) -> DataFrame:
    """Sanity checks on derived metrics."""
    return Q.metric_checks(detail_events(spark, root))


METRIC_CHECKS_BODY = (
    """
, rates AS ("""
    + _rates_sql("user_id", ("viewers", "carters", "buyers"), by="dt")
    + """)
, mc AS (
  SELECT 'conversion_rate_in_range' AS check_name,
    (count(*) FILTER (WHERE view_to_cart < 0 OR view_to_cart > 1) + count(*) FILTER (WHERE cart_to_purchase < 0 OR cart_to_purchase > 1)
     + count(*) FILTER (WHERE view_to_purchase < 0 OR view_to_purchase > 1))::DOUBLE AS observed FROM rates
  UNION ALL SELECT 'uv_not_above_pv', (count(DISTINCT user_id) - count(*) FILTER (WHERE event_type = 'view'))::DOUBLE FROM detail
  UNION ALL SELECT 'buyers_not_above_users',
    (count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) - count(DISTINCT user_id))::DOUBLE FROM detail
)
"""
)

METRIC_CHECKS_SQL = with_detail(
    METRIC_CHECKS_BODY
    + "SELECT check_name, observed, CASE WHEN check_name = 'conversion_rate_in_range' THEN observed = 0 ELSE observed <= 0 END AS passed FROM mc"
)


def missing_dates(spark: SparkSession, root: str) -> DataFrame:
    """Days from 2020-10-01 to 2021-01-31 without any detail row."""
    return Q.missing_dates(parsed_events(spark, root))


MISSING_DATES_BODY = """
, md AS (
  SELECT CAST(g.d AS DATE) AS dt FROM range(DATE '2020-10-01', DATE '2021-02-01', INTERVAL 1 DAY) g(d)
  WHERE CAST(g.d AS DATE) NOT IN (SELECT dt FROM detail WHERE dt IS NOT NULL)
)
"""

MISSING_DATES_SQL = with_detail(MISSING_DATES_BODY + "SELECT dt FROM md")


def acceptance_checks(spark: SparkSession, root: str) -> DataFrame:
    """All pre-release checks in one table."""
    return Q.acceptance_checks(raw_events(spark, root), detail_events(spark, root))


ACCEPTANCE_CHECKS_SQL = with_detail(
    DETAIL_CHECKS_BODY
    + METRIC_CHECKS_BODY
    + MISSING_DATES_BODY
    + """
, o AS (SELECT CASE WHEN (SELECT count(*) FROM shop_events) = 0 THEN 0.0
   ELSE ((SELECT count(*) FROM shop_events) - (SELECT count(*) FROM detail))::DOUBLE / (SELECT count(*) FROM shop_events) END AS observed)
SELECT 'row_count_reconciled' AS check_name, observed, observed < 0.001 AS passed FROM o
UNION ALL SELECT check_name, observed, observed = 0 FROM dc
UNION ALL SELECT check_name, observed,
  CASE WHEN check_name = 'conversion_rate_in_range' THEN observed = 0 ELSE observed <= 0 END FROM mc
UNION ALL SELECT 'missing_dates', (SELECT count(*) FROM md)::DOUBLE, (SELECT count(*) FROM md) = 0
"""
)
