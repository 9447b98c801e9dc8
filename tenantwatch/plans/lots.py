"""Reports that relate requests to tax lots, owners and affordable-housing projects.

Requests are first reduced to counts per lot key (a partial-then-final
aggregate, so the building holding a tenth of all requests costs one row
per task), and only these per-lot counts meet the lot tables in a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantwatch import tables
from tenantwatch.functions import expressions as X
from tenantwatch.functions import lookups as L
from tenantwatch.functions import sql_text as S
from tenantwatch.session import MEASURED_BROADCASTS, materialize, settings


def typed_lot_columns(lots: DataFrame) -> DataFrame:
    """Tax lots with a padded key, decoded land use and lenient-int measures."""
    ints = [
        X.lenient_int(c).alias(c)
        for c in (*L.LOT_MEASURES, "yearbuilt", "yearalter1", "yearalter2")
    ]
    return lots.select(X.pad_lot_key("bbl").alias("bbl"), X.decode_landuse("landuse").alias("landuse_category"), *ints)


def typed_lots(spark: SparkSession, root: str) -> DataFrame:
    """One row per tax lot: normalized key, land-use label and numeric measures."""
    return typed_lot_columns(tables.tax_lots(spark, root))


def requests_per_lot(requests: DataFrame, problems: DataFrame | None = None) -> DataFrame:
    """Distinct requests per padded lot key of the request (and how many were confirmed, with ``problems``)."""
    req = (
        requests.select("unique_key", X.pad_lot_key("bbl").alias("bbl"))
        .where(F.col("bbl").isNotNull())
        .dropDuplicates(["unique_key"])
    )
    aggs = [F.count(F.lit(1)).alias("requests")]
    if problems is not None:
        confirmed = problems.where(F.col("unique_key").isNotNull()).select("unique_key").distinct().withColumn(
            "_confirmed", F.lit(1)
        )
        req = req.join(confirmed, "unique_key", "left")
        aggs.append(F.count("_confirmed").alias("validated"))
    return req.groupBy("bbl").agg(*aggs)


def first_lot_per_key(lots: DataFrame, *cols: str) -> DataFrame:
    """One lot per padded key: the row with the smallest raw key (``min_by``, aggregated map-side)."""
    return (
        lots.groupBy(X.pad_lot_key("bbl").alias("bbl"))
        .agg(F.min_by(F.struct(*cols), F.col("bbl")).alias("_lot"))
        .select("bbl", *[F.col(f"_lot.{c}").alias(c) for c in cols])
    )


def _top(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank: a distributed top-k, then numbering of k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_buildings_per_unit(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` lots with the most requests per residential unit."""
    lots = first_lot_per_key(tables.tax_lots(spark, root), "unitsres")
    lots = lots.select("bbl", X.lenient_int("unitsres").alias("unitsres")).where(F.col("unitsres") > 0)
    counts = requests_per_lot(tables.service_requests(spark, root))
    df = lots.join(counts, "bbl", "left").withColumn("requests", F.coalesce("requests", F.lit(0)).cast("long"))
    df = df.withColumn("per_unit", F.col("requests") / F.col("unitsres"))
    ranked = _top(df, [F.desc("per_unit"), F.desc("requests"), F.asc("bbl")], k)
    return ranked.select("rank", "bbl", "requests", "unitsres", "per_unit")


def building_age_band_rates(spark: SparkSession, root: str, min_year: int = 1800) -> DataFrame:
    """Lots and requests per decade of construction, with requests per lot."""
    lots = tables.tax_lots(spark, root).select(
        X.pad_lot_key("bbl").alias("bbl"), X.lenient_int("yearbuilt").alias("year")
    )
    lots = lots.withColumn("decade", F.when(F.col("year") >= min_year, F.floor(F.col("year") / 10) * 10).cast("int"))
    lot_counts = lots.groupBy("decade").agg(F.count(F.lit(1)).alias("lots"))
    counts = requests_per_lot(tables.service_requests(spark, root))
    per_decade = (
        lots.select("decade", "bbl")
        .distinct()
        .join(counts, "bbl", "inner")
        .groupBy("decade")
        .agg(F.sum("requests").alias("requests"))
    )
    out = lot_counts.join(per_decade, lot_counts["decade"].eqNullSafe(per_decade["decade"]), "left").select(
        lot_counts["decade"], "lots", F.coalesce(per_decade["requests"], F.lit(0)).cast("long").alias("requests")
    )
    return out.withColumn("per_lot", F.col("requests") / F.col("lots"))


def landuse_complaint_mix(spark: SparkSession, root: str) -> DataFrame:
    """Complaint categories within each land-use category of the requested lots, with shares."""
    req = (
        tables.service_requests(spark, root)
        .select(
            "unique_key",
            X.pad_lot_key("bbl").alias("bbl"),
            X.categorize_complaint("complaint_type", normalize=True).alias("complaint_category"),
        )
        .where(F.col("bbl").isNotNull())
        .dropDuplicates(["unique_key"])
    )
    counts = req.groupBy("bbl", "complaint_category").agg(F.count(F.lit(1)).alias("_n"))
    lot_use = tables.tax_lots(spark, root).select(
        X.pad_lot_key("bbl").alias("bbl"), X.decode_landuse("landuse").alias("landuse_category")
    ).distinct()
    mix = (
        counts.join(lot_use, "bbl", "inner")
        .groupBy("landuse_category", "complaint_category")
        .agg(F.sum("_n").alias("requests"))
    )
    total = F.sum("requests").over(Window.partitionBy("landuse_category"))
    return mix.withColumn("share", F.col("requests") / total)


def affordable_building_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Per affordable-housing project: buildings, units and the requests at its buildings."""
    aff = tables.affordable_buildings(spark, root)
    projects = aff.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("buildings"), F.sum(X.lenient_int("total_units")).alias("units")
    )
    project_lots = aff.select("project_id", X.pad_lot_key("bbl").alias("bbl")).where(F.col("bbl").isNotNull()).distinct()
    counts = requests_per_lot(tables.service_requests(spark, root))
    reqs = project_lots.join(counts, "bbl", "inner").groupBy("project_id").agg(F.sum("requests").alias("_r"))
    out = projects.join(reqs, "project_id", "left").withColumn("requests", F.coalesce("_r", F.lit(0)).cast("long"))
    per = F.when(F.col("units").isNotNull() & (F.col("units") != 0), F.lit(100.0) * F.col("requests") / F.col("units"))
    return out.select("project_id", "buildings", "units", "requests", per.alias("per_100_units"))


def community_board_rates(spark: SparkSession, root: str) -> DataFrame:
    """Requests per thousand residential units for each community board."""
    lots = tables.tax_lots(spark, root)
    boards = lots.groupBy("community_board").agg(
        F.count(F.lit(1)).alias("lots"), F.sum(X.lenient_int("unitsres")).alias("units")
    )
    board_lots = lots.select("community_board", X.pad_lot_key("bbl").alias("bbl")).distinct()
    counts = requests_per_lot(tables.service_requests(spark, root))
    reqs = board_lots.join(counts, "bbl", "inner").groupBy("community_board").agg(F.sum("requests").alias("_r"))
    out = boards.join(reqs, boards["community_board"].eqNullSafe(reqs["community_board"]), "left").select(
        boards["community_board"], "lots", "units", F.coalesce("_r", F.lit(0)).cast("long").alias("requests")
    )
    per = F.when(F.col("units").isNotNull() & (F.col("units") != 0), F.lit(1000.0) * F.col("requests") / F.col("units"))
    return out.withColumn("per_1000_units", per)


def owner_portfolio_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Per normalized owner name: lots, residential units, requests and confirmed requests."""
    lots = tables.tax_lots(spark, root).select(
        X.collapsed_upper("ownername").alias("owner"), X.pad_lot_key("bbl").alias("bbl"), "unitsres"
    ).where(F.col("owner").isNotNull())
    owners = lots.groupBy("owner").agg(F.count(F.lit(1)).alias("lots"), F.sum(X.lenient_int("unitsres")).alias("units"))
    counts = requests_per_lot(tables.service_requests(spark, root), tables.maintenance_problems(spark, root))
    reqs = (
        lots.select("owner", "bbl")
        .distinct()
        .join(counts, "bbl", "inner")
        .groupBy("owner")
        .agg(F.sum("requests").alias("_r"), F.sum("validated").alias("_v"))
    )
    return owners.join(reqs, "owner", "left").select(
        "owner",
        "lots",
        "units",
        F.coalesce("_r", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("_v", F.lit(0)).cast("long").alias("validated"),
    )


def worst_buildings_open_problems(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` lots with the most open housing-department problems, with the lot's address."""
    mp = tables.maintenance_problems(spark, root)
    open_ = mp.where((F.col("problem_status") == "OPEN")).select(X.pad_lot_key("bbl").alias("bbl"), "complaint_id").where(
        F.col("bbl").isNotNull()
    )
    per_lot = open_.groupBy("bbl").agg(
        F.count(F.lit(1)).alias("open_problems"), F.count_distinct("complaint_id").alias("complaints")
    )
    ranked = _top(per_lot, [F.desc("open_problems"), F.desc("complaints"), F.asc("bbl")], k)
    # The address lookup only needs the k ranked keys: a side of at most k rows, broadcast.
    addresses = first_lot_per_key(tables.tax_lots(spark, root), "address")
    out = addresses.join(F.broadcast(ranked), "bbl", "right")
    return out.select("rank", "bbl", "open_problems", "complaints", "address")


def owner_network_components(spark: SparkSession, root: str, max_rounds: int | None = None) -> DataFrame:
    """Connected groups of lots linked by a shared owner or a shared affordable-housing project.

    Links become edges to a hub per owner and per project (never all pairs
    of a group). Components are then found by iterated label propagation
    over the edge table: each round every node takes the smallest label of
    its neighbours, as joins and aggregates, until no label changes. Each
    round's labels are checkpointed to cut the lineage.
    """
    lots = tables.tax_lots(spark, root)
    aff = tables.affordable_buildings(spark, root)
    nodes = lots.select(X.pad_lot_key("bbl").alias("node")).distinct()
    owner_edges = lots.select(
        X.pad_lot_key("bbl").alias("node"), F.concat(F.lit("o:"), X.collapsed_upper("ownername")).alias("hub")
    ).where(F.col("hub").isNotNull())
    project_edges = (
        aff.select(X.pad_lot_key("bbl").alias("node"), F.concat(F.lit("p:"), F.col("project_id").cast("string")).alias("hub"))
        .where(F.col("node").isNotNull() & F.col("hub").isNotNull())
        .join(nodes, "node", "left_semi")
    )
    edges = owner_edges.unionByName(project_edges).distinct()
    labels = connected_components(nodes, edges, max_rounds)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component", "inner").select(F.col("node").alias("bbl"), "component", "size")


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Smallest node label of each node's component in a bipartite node-hub graph.

    ``edges`` has ``node`` and ``hub`` columns. A round moves the smallest
    node label through the hubs (hub label = min over its nodes, node label
    = min(own, min over its hubs)) and then jumps each label to its label's
    label, which halves long chains. Labels only decrease and always name a
    node of the same component, so the loop ends at each component's
    smallest node. Hubs with one node are dropped first. Rounds repeat until
    no label changes; ``max_rounds`` turns a graph that needs more rounds
    into an error rather than a partial answer. Each round's labels are
    written out: a round refers to the previous labels several times, so
    without the cut the plan would grow with every round.
    The label join can be skewed (a big component shares one label); the
    adaptive skew-join split of the session handles it.
    """
    with settings(nodes.sparkSession, MEASURED_BROADCASTS):
        hub_sizes = edges.groupBy("hub").agg(F.count(F.lit(1)).alias("_n"))
        edges = materialize(edges.join(hub_sizes.where(F.col("_n") > 1), "hub", "left_semi"), "edges")
        labels = nodes.select("node", F.col("node").alias("component"))
        rounds = 0
        while True:
            rounds += 1
            if max_rounds is not None and rounds > max_rounds:
                raise RuntimeError(f"components did not converge within {max_rounds} rounds")
            step = materialize(_propagate(edges, labels), "labels")
            changed = step.where(F.col("component") != F.col("_old")).limit(1).count()
            labels = step.drop("_old")
            if changed == 0:
                return labels


def _propagate(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """One round: labels flow node -> hub -> node, then each label jumps to its label's label.

    The previous label is kept as ``_old`` so the caller can tell whether anything changed.
    """
    hub_label = edges.join(labels, "node").groupBy("hub").agg(F.min("component").alias("_h"))
    proposed = edges.join(hub_label, "hub").groupBy("node").agg(F.min("_h").alias("_p"))
    step = labels.join(proposed, "node", "left").select(
        "node", F.least("component", F.coalesce("_p", "component")).alias("component"), F.col("component").alias("_old")
    )
    jump = step.select(F.col("node").alias("_n2"), F.col("component").alias("_c2"))
    return step.join(jump, step["component"] == jump["_n2"], "left").select(
        "node", F.least("component", F.coalesce("_c2", "component")).alias("component"), "_old"
    )


def owner_name_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Owner-name spellings that denote the same owner, beyond case and spacing.

    Spellings with the same :func:`owner_cluster_key` fall together, such as
    ``Yarrow Properties Co.`` and ``YARROW  PROPERTIES``; so do rare typing
    errors and the name they stand for (see :func:`misspelled_names`). One row
    per spelling with its cluster key, the cluster's most common spelling, and
    the number of lots.
    """
    return cluster_owner_names(tables.tax_lots(spark, root))


def cluster_owner_names(lots: DataFrame) -> DataFrame:
    """The clusters of :func:`owner_name_clusters` for any table with an ``ownername``."""
    spellings = lots.where(F.col("ownername").isNotNull()).groupBy(F.col("ownername").alias("spelling")).agg(F.count(F.lit(1)).alias("lots"))
    spellings = materialize(spellings.withColumn("cluster_key", owner_cluster_key(F.col("spelling"))), "owner-spellings")
    meant = misspelled_names(spellings.groupBy(F.col("cluster_key").alias("name")).agg(F.sum("lots").alias("lots")))
    # Spark takes these tables to be far smaller than they are, and would send them all through its driver.
    spellings = spellings.join(meant.withColumnRenamed("name", "cluster_key").hint("merge"), "cluster_key", "left")
    spellings = spellings.withColumn("cluster_key", F.coalesce("meant", "cluster_key")).drop("meant")
    canonical = spellings.groupBy("cluster_key").agg(
        F.max_by("spelling", F.struct("lots", F.col("spelling"))).alias("canonical_name"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("lots").alias("cluster_lots"),
    )
    return spellings.join(canonical.hint("merge"), "cluster_key", "inner").select(
        "spelling", "cluster_key", "canonical_name", "lots", "spellings", "cluster_lots"
    )


def misspelled_names(names: DataFrame, least_length: int = 8, ratio: int = 4) -> DataFrame:
    """``name`` and ``meant`` for each row of ``names`` (name, lots) that looks like a typing error of another name.

    Two names are close if leaving out at most one letter of each makes them
    equal: one letter is missing, added, wrong, or has changed places. First
    letters and digits must agree, as ``12 ELM ST`` and ``13 ELM ST`` are
    two owners. A name is an error if a close one has at least ``ratio`` times
    its lots; of several, the one with most lots is meant. Names that are
    errors themselves are never meant. Shorter names than ``least_length`` are
    left alone.

    Names meet on their shortened forms, so no pairs of names are compared, and
    each form keeps only its most common name.
    """
    name = F.col("name")
    shorter = F.transform(F.sequence(F.lit(2), F.length(name)), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    same_form = Window.partitionBy("form", "digits")

    def commonest(names: DataFrame, among: Column) -> DataFrame:
        forms = names.where(F.length(name) >= least_length).select(
            "name", "lots", among.alias("among"), F.regexp_replace(name, "[^0-9]", "").alias("digits"),
            F.explode(F.array_distinct(F.array_append(shorter, name))).alias("form"),
        )
        top = F.max(F.when(F.col("among"), F.struct("lots", "name"))).over(same_form)
        near = forms.withColumn("top", top).groupBy("name").agg(F.max("lots").alias("lots"), F.max("top").alias("top"))
        return near.where(F.col("top.lots") >= ratio * F.col("lots")).select("name", F.col("top.name").alias("meant"))

    errors = materialize(commonest(names, F.lit(True)), "misspelled-names")
    return commonest(names.join(errors.hint("merge"), "name", "left"), F.col("meant").isNull())


# Company-form words dropped from owner names before clustering.
OWNER_SUFFIXES = ("LLC", "L L C", "INC", "INCORPORATED", "CORP", "CORPORATION", "CO", "COMPANY", "LP", "L P", "LTD", "TRUST")


def owner_cluster_key(name) -> F.Column:
    """Upper case, accents and punctuation removed, company-form words dropped, spaces collapsed.

    A name of company-form words or other scripts only keeps its upper-case
    text, so that such owners stay apart.
    """
    plain = F.regexp_replace(F.upper(F.trim(name)), r"\s+", " ")
    text = F.regexp_replace(plain, "['’]", "")
    text = F.translate(text, "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ", "AAAAAACEEEEIIIINOOOOOUUUUY")
    text = F.regexp_replace(text, r"[^A-Z0-9 ]", " ")
    text = F.regexp_replace(text, " +", " ")
    suffix = "|".join(OWNER_SUFFIXES)
    text = F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), f" ({suffix})(?= )", "")
    key = F.trim(F.regexp_replace(text, " +", " "))
    return F.when(key == "", plain).otherwise(key)


# ------------------------------------------------------------ reference SQL

_PAD = S.pad_lot_key("bbl")
_REQ_PER_LOT = f"(SELECT bbl, count(*) AS n FROM (SELECT DISTINCT unique_key, {_PAD} AS bbl FROM service_requests) WHERE bbl IS NOT NULL GROUP BY bbl)"

TYPED_LOTS_SQL = f"""
SELECT {_PAD} AS bbl, {S.landuse('landuse')} AS landuse_category,
""" + ",\n".join(
    f"       {S.lenient_int(c)} AS {c}" for c in (*L.LOT_MEASURES, "yearbuilt", "yearalter1", "yearalter2")
) + """
FROM tax_lots
"""

TOP_BUILDINGS_PER_UNIT_SQL = f"""
WITH l AS (SELECT * FROM (SELECT {_PAD} AS bbl, {S.lenient_int('unitsres')} AS unitsres,
                  row_number() OVER (PARTITION BY {_PAD} ORDER BY bbl) AS rn FROM tax_lots) WHERE rn = 1),
j AS (SELECT l.bbl, CAST(coalesce(r.n, 0) AS BIGINT) AS requests, l.unitsres,
             coalesce(r.n, 0) / l.unitsres AS per_unit
      FROM l LEFT JOIN {_REQ_PER_LOT} r ON l.bbl = r.bbl WHERE l.unitsres > 0)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY per_unit DESC, requests DESC, bbl) AS INTEGER) AS rank,
         bbl, requests, unitsres, per_unit FROM j) WHERE rank <= 100
"""

BUILDING_AGE_BAND_RATES_SQL = f"""
WITH l AS (SELECT {_PAD} AS bbl, CASE WHEN {S.lenient_int('yearbuilt')} >= 1800
                  THEN CAST(floor({S.lenient_int('yearbuilt')} / 10) * 10 AS INTEGER) END AS decade FROM tax_lots),
lots AS (SELECT decade, count(*) AS lots FROM l GROUP BY decade),
req AS (SELECT d.decade, count(DISTINCT r.unique_key) AS requests
        FROM (SELECT DISTINCT decade, bbl FROM l) d
        JOIN (SELECT DISTINCT unique_key, {_PAD} AS bbl FROM service_requests) r ON r.bbl = d.bbl
        GROUP BY d.decade)
SELECT lots.decade, lots.lots, CAST(coalesce(req.requests, 0) AS BIGINT) AS requests,
       coalesce(req.requests, 0) / lots.lots AS per_lot
FROM lots LEFT JOIN req ON lots.decade IS NOT DISTINCT FROM req.decade
"""

LANDUSE_COMPLAINT_MIX_SQL = f"""
WITH r AS (SELECT DISTINCT unique_key, {_PAD} AS bbl, {S.category('complaint_type', normalize=True)} AS complaint_category
           FROM service_requests),
l AS (SELECT DISTINCT {_PAD} AS bbl, {S.landuse('landuse')} AS landuse_category FROM tax_lots),
m AS (SELECT l.landuse_category, r.complaint_category, count(DISTINCT r.unique_key) AS requests
      FROM r JOIN l ON r.bbl = l.bbl GROUP BY 1, 2)
SELECT landuse_category, complaint_category, requests,
       requests / sum(requests) OVER (PARTITION BY landuse_category) AS share FROM m
"""

AFFORDABLE_BUILDING_COMPLAINTS_SQL = f"""
WITH p AS (SELECT project_id, count(*) AS buildings, CAST(sum({S.lenient_int('total_units')}) AS BIGINT) AS units
           FROM affordable_buildings GROUP BY project_id),
pl AS (SELECT DISTINCT project_id, {_PAD} AS bbl FROM affordable_buildings WHERE bbl IS NOT NULL),
r AS (SELECT pl.project_id, count(DISTINCT q.unique_key) AS requests
      FROM pl JOIN (SELECT DISTINCT unique_key, {_PAD} AS bbl FROM service_requests) q ON q.bbl = pl.bbl
      GROUP BY pl.project_id)
SELECT p.project_id, p.buildings, p.units, CAST(coalesce(r.requests, 0) AS BIGINT) AS requests,
       CASE WHEN p.units IS NOT NULL AND p.units <> 0 THEN 100.0 * coalesce(r.requests, 0) / p.units END AS per_100_units
FROM p LEFT JOIN r ON p.project_id = r.project_id
"""

COMMUNITY_BOARD_RATES_SQL = f"""
WITH b AS (SELECT community_board, count(*) AS lots, CAST(sum({S.lenient_int('unitsres')}) AS BIGINT) AS units
           FROM tax_lots GROUP BY community_board),
bl AS (SELECT DISTINCT community_board, {_PAD} AS bbl FROM tax_lots),
r AS (SELECT bl.community_board, count(DISTINCT q.unique_key) AS requests
      FROM bl JOIN (SELECT DISTINCT unique_key, {_PAD} AS bbl FROM service_requests) q ON q.bbl = bl.bbl
      GROUP BY bl.community_board)
SELECT b.community_board, b.lots, b.units, CAST(coalesce(r.requests, 0) AS BIGINT) AS requests,
       CASE WHEN b.units IS NOT NULL AND b.units <> 0 THEN 1000.0 * coalesce(r.requests, 0) / b.units END AS per_1000_units
FROM b LEFT JOIN r ON b.community_board IS NOT DISTINCT FROM r.community_board
"""

OWNER_PORTFOLIO_COMPLAINTS_SQL = f"""
WITH l AS (SELECT {S.collapsed_upper('ownername')} AS owner, {_PAD} AS bbl, unitsres FROM tax_lots WHERE ownername IS NOT NULL),
o AS (SELECT owner, count(*) AS lots, CAST(sum({S.lenient_int('unitsres')}) AS BIGINT) AS units FROM l GROUP BY owner),
q AS (SELECT DISTINCT unique_key, {_PAD} AS bbl FROM service_requests),
k AS (SELECT DISTINCT unique_key AS key FROM maintenance_problems WHERE unique_key IS NOT NULL),
r AS (SELECT ol.owner, count(DISTINCT q.unique_key) AS requests, count(DISTINCT k.key) AS validated
      FROM (SELECT DISTINCT owner, bbl FROM l) ol JOIN q ON q.bbl = ol.bbl LEFT JOIN k ON k.key = q.unique_key
      GROUP BY ol.owner)
SELECT o.owner, o.lots, o.units, CAST(coalesce(r.requests, 0) AS BIGINT) AS requests,
       CAST(coalesce(r.validated, 0) AS BIGINT) AS validated
FROM o LEFT JOIN r ON o.owner = r.owner
"""

WORST_BUILDINGS_OPEN_PROBLEMS_SQL = f"""
WITH p AS (SELECT {_PAD} AS bbl, count(*) AS open_problems, count(DISTINCT complaint_id) AS complaints
           FROM maintenance_problems WHERE problem_status = 'OPEN' AND bbl IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY open_problems DESC, complaints DESC, bbl) AS INTEGER) AS rank, * FROM p),
a AS (SELECT bbl, address FROM (SELECT {_PAD} AS bbl, address,
             row_number() OVER (PARTITION BY {_PAD} ORDER BY bbl) AS rn FROM tax_lots) WHERE rn = 1)
SELECT r.rank, r.bbl, r.open_problems, r.complaints, a.address
FROM r LEFT JOIN a ON r.bbl = a.bbl WHERE r.rank <= 100
"""

OWNER_NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT DISTINCT {_PAD} AS node FROM tax_lots),
hubs AS (
  SELECT {_PAD} AS node, 'o:' || {S.collapsed_upper('ownername')} AS hub FROM tax_lots WHERE ownername IS NOT NULL
  UNION
  SELECT {_PAD} AS node, 'p:' || CAST(project_id AS VARCHAR) AS hub FROM affordable_buildings
  WHERE bbl IS NOT NULL AND project_id IS NOT NULL AND {_PAD} IN (SELECT node FROM nodes)),
edges AS (SELECT DISTINCT a.node AS src, b.node AS dst FROM hubs a JOIN hubs b ON a.hub = b.hub),
reach(src, dst) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT reach.src, edges.dst FROM reach JOIN edges ON reach.dst = edges.src),
comp AS (SELECT src AS node, min(dst) AS component FROM reach GROUP BY src)
SELECT node AS bbl, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
