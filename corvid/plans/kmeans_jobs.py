"""K-means jobs over point and centre lines (``id<TAB>x1,...,xd``).

Points come from ``point_lines``, the initial centres from
``centre_lines``; every point line counts, repeats included. The shared
``embeddings`` table gives a second data set whose rows with id below 20
are the initial centres.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corvid.functions.fields import INT_PATTERN
from corvid.operators import clustering as K
from corvid.operators.seeding import choose_centres
from corvid.operators.sizing import materialize
from corvid.session import new_folder
from corvid.sinks.store import current_version, read_version, write_version
from corvid.sinks.text import read_lines, write_lines
from corvid.sources.tables import read_table

MAX_ROUNDS = 100
TOLERANCE = 1e-6


def initial_centres(spark: SparkSession, tables_dir: str) -> K.Centres:
    """The centres of ``centre_lines``; a line that is repeated exactly is one centre."""
    lines = read_table(spark, tables_dir, "centre_lines").dropDuplicates(["line"])
    return K.collect_centres(K.parse_vectors(lines, None))


def read_points_with(spark: SparkSession, tables_dir: str, d: int) -> DataFrame:
    return K.parse_vectors(read_table(spark, tables_dir, "point_lines"), d)


def centre_dimension(spark: SparkSession, tables_dir: str) -> int:
    """Number of values on the centre line with the smallest id."""
    centres = K.parse_vectors(read_table(spark, tables_dir, "centre_lines"), None)
    first = centres.orderBy("id").select(F.size("vec")).first()
    if first is None:
        raise ValueError("no centre lines")
    return int(first[0])


def read_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, vec`` of every point line, checked against the centres' dimension."""
    return read_points_with(spark, tables_dir, centre_dimension(spark, tables_dir))


def _points_and_centres(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, K.Centres]:
    centres = initial_centres(spark, tables_dir)
    return read_points_with(spark, tables_dir, len(centres[0][1])), centres


def point_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point and centre lines K-means would refuse, with the first problem found.

    d is the value count of the centre line with the smallest id. Rejected
    lines are also written to a quarantine folder.
    """
    points = read_table(spark, tables_dir, "point_lines").select(
        "path", "line", F.lit(False).alias("is_centre"))
    centres = read_table(spark, tables_dir, "centre_lines").select(
        "path", "line", F.lit(True).alias("is_centre"))
    tab = F.instr("line", "\t")
    id_text = F.substring("line", F.lit(1), tab - 1)
    cid = F.when((tab > 0) & id_text.rlike(INT_PATTERN), id_text.try_cast("bigint"))
    centres = centres.withColumn("cid", cid)
    first = (centres.where(F.col("cid").isNotNull()).orderBy("cid").limit(1)
             .select(F.size(F.split(F.substr(F.col("line"), tab + 1), ",", -1))).first())
    d = int(first[0]) if first else 0
    ids = centres.where(F.col("cid").isNotNull()).groupBy("cid").agg(
        F.count(F.lit(1)).alias("n_same"))
    centres = centres.join(ids, "cid", "left").select(
        "path", "line", "is_centre", (F.coalesce("n_same", F.lit(0)) > 1).alias("repeated"))
    points = points.withColumn("repeated", F.lit(False))
    both = points.unionByName(centres)
    problem = F.coalesce(K.vector_problem(F.col("line"), d),
                         F.when(F.col("is_centre") & F.col("repeated"), "repeated_centre"))
    rejects = materialize(both.select("path", "line", problem.alias("problem"))
                          .where(F.col("problem").isNotNull()), "point_rejects")
    write_lines(rejects, "line", new_folder(spark, "point_rejects"))
    return rejects


def kmeans_assign_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    points, centres = _points_and_centres(spark, tables_dir)
    return K.assign_clusters(points, centres).select("id", "centre_id", "dist2")


def kmeans_one_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One update from the initial centres, with point counts and each centre's move."""
    points, centres = _points_and_centres(spark, tables_dir)
    new, counts, shifts = K.update_centroids(centres, K.round_sums(points, centres))
    rows = [(cid, [float(x) for x in v], counts[cid], s) for (cid, v), s in zip(new, shifts)]
    return spark.createDataFrame(
        rows, "centre_id bigint, centroid array<double>, n_points bigint, shift double")


def kmeans_fixed_rounds(spark: SparkSession, tables_dir: str, r: int = 12) -> DataFrame:
    points, centres = _points_and_centres(spark, tables_dir)
    res = K.kmeans(points, centres, fixed_rounds=r)
    return K.centres_frame(spark, res.centres, res.n_points)


def run_kmeans(spark: SparkSession, tables_dir: str) -> K.KMeansResult:
    points, centres = _points_and_centres(spark, tables_dir)
    return K.kmeans(points, centres, MAX_ROUNDS, TOLERANCE)


def write_centres(spark: SparkSession, res: K.KMeansResult, path: str) -> None:
    """``centre_id<TAB>x1,...,xd`` lines, numbers in shortest round-trip form."""
    df = K.centres_frame(spark, res.centres)
    line = F.concat(F.col("centre_id").cast("string"), F.lit("\t"),
                    F.array_join(F.transform("centroid", lambda x: x.cast("string")), ","))
    write_lines(df, line, path)


def kmeans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster from the supplied centres to convergence and write the final centres."""
    res = run_kmeans(spark, tables_dir)
    write_centres(spark, res, new_folder(spark, "kmeans"))
    return K.centres_frame(spark, res.centres, res.n_points, res.rounds)


def continue_kmeans(spark: SparkSession, points: DataFrame, initial: K.Centres, state: str,
                    stop_after: int | None = None) -> K.KMeansResult:
    """Run K-means after the last round saved in the folder ``state``, saving each further one.

    Without a saved round it starts from ``initial``. A saved run that had
    converged or reached the last round is returned as it is.
    """
    def save(result: K.KMeansResult) -> None:
        rows = K.centres_frame(spark, result.centres, result.n_points)
        write_version(rows.withColumn("max_shift", F.lit(max(result.shifts))), state, result.rounds)

    done = current_version(spark, state)
    if done is None:
        return K.kmeans(points, initial, MAX_ROUNDS, TOLERANCE, on_round=save, stop_after=stop_after)
    saved = read_version(spark, state, done)
    centres = K.collect_centres(saved, "centre_id", "centroid")
    rows = saved.select("centre_id", "n_points", "max_shift").collect()
    if rows[0]["max_shift"] <= TOLERANCE or done >= min(MAX_ROUNDS, stop_after or MAX_ROUNDS):
        return K.KMeansResult(centres, {r["centre_id"]: r["n_points"] for r in rows}, done)
    return K.kmeans(points, centres, MAX_ROUNDS, TOLERANCE, start_round=done, on_round=save, stop_after=stop_after)


def kmeans_resume_job(spark: SparkSession, tables_dir: str, stop_round: int = 3) -> DataFrame:
    """Run that saves its centres after every round, is stopped after ``stop_round``,
    and is resumed from the last saved round to convergence."""
    state = new_folder(spark, "kmeans_state")
    points, centres = _points_and_centres(spark, tables_dir)
    continue_kmeans(spark, points, centres, state, stop_after=stop_round)
    res = continue_kmeans(spark, points, centres, state)
    write_centres(spark, res, new_folder(spark, "kmeans"))
    return K.centres_frame(spark, res.centres, res.n_points, res.rounds)


def final_assignments(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, K.KMeansResult]:
    points, centres = _points_and_centres(spark, tables_dir)
    res = K.kmeans(points, centres, MAX_ROUNDS, TOLERANCE)
    return K.assign_clusters(points, res.centres), res


def kmeans_final_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    assigned, _ = final_assignments(spark, tables_dir)
    return assigned.select("id", "centre_id", "dist2")


def kmeans_cost_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    res = run_kmeans(spark, tables_dir)
    rows = [(t.round, t.cost, t.max_shift, t.n_empty) for t in res.trace]
    return spark.createDataFrame(rows, "round int, cost double, max_shift double, n_empty int")


def kmeans_elbow_over_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final cost and rounds of a run from the first k initial centres, for every k from 2.

    The cost is the sum of squared distances to the nearest final centre;
    where it stops falling much is a good number of clusters.
    """
    points, centres = _points_and_centres(spark, tables_dir)
    points = materialize(points.select("vec"), "points")
    rows = []
    for k in range(2, len(centres) + 1):
        res = K.kmeans(points, centres[:k], MAX_ROUNDS, TOLERANCE)
        cost = sum(v[1] for v in K.round_sums(points, res.centres).values())
        rows.append((k, float(cost), res.rounds))
    return spark.createDataFrame(rows, "k int, cost double, rounds int")


def kmeans_own_centres(spark: SparkSession, tables_dir: str, k: int = 20, seed: int = 0) -> DataFrame:
    """K-means from ``k`` centres chosen among the points: ``centre_id, centroid, n_points, cost``.

    ``n_points`` and ``cost``, the sum of squared distances, are those of the
    points nearest to the final centre. Without points there are no rows.
    """
    points = materialize(K.parse_vectors(read_table(spark, tables_dir, "point_lines"), None), "points")
    first, rows = points.first(), []
    if first is not None:
        points = K.check_dimension(points, len(first["vec"]))
        res = K.kmeans(points, choose_centres(points, k, seed), MAX_ROUNDS, TOLERANCE)
        sums = K.round_sums(points, res.centres)
        rows = [(cid, [float(x) for x in v], *sums.get(cid, (0, 0.0))[:2]) for cid, v in res.centres]
    return spark.createDataFrame(rows, "centre_id bigint, centroid array<double>, n_points bigint, cost double")


def kmeans_cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per final centre: size, mean and largest distance of its points, nearest other centre."""
    assigned, res = final_assignments(spark, tables_dir)
    stats = assigned.groupBy("centre_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.sqrt("dist2")).alias("mean_dist"),
        F.max(F.sqrt("dist2")).alias("max_dist"))
    rows = []
    for cid, v in res.centres:
        best = None
        for oid, w in res.centres:
            if oid == cid:
                continue
            g = math.sqrt(sum((a - b) * (a - b) for a, b in zip(v, w)))
            if best is None or g < best[1]:
                best = (oid, g)
        rows.append((cid, best[0] if best else None, best[1] if best else None))
    near = spark.createDataFrame(rows, "centre_id bigint, nearest_centre bigint, gap double")
    out = F.broadcast(near).join(stats, "centre_id", "left")
    return out.select("centre_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_points"),
                      "mean_dist", "max_dist", "nearest_centre", "gap")


def kmeans_outliers(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k points farthest from their final centre, ties at the k-th distance kept.

    Exact repeats of a line count once. The k-th distance comes from a
    per-partition top-k merge, so no task sees more than k rows of it.
    """
    centres = initial_centres(spark, tables_dir)
    lines = read_table(spark, tables_dir, "point_lines").select("line").distinct()
    points = K.parse_vectors(lines, len(centres[0][1]))
    res = K.kmeans(read_points_with(spark, tables_dir, len(centres[0][1])), centres,
                   MAX_ROUNDS, TOLERANCE)
    scored = K.assign_clusters(points, res.centres).select(
        "id", "centre_id", F.sqrt("dist2").alias("dist"))
    top = scored.orderBy(F.col("dist").desc()).limit(k).agg(F.min("dist")).first()[0]
    if top is None:
        return scored.limit(0).withColumn("rank", F.lit(1))
    kept = scored.where(F.col("dist") >= F.lit(top))
    # At most k rows plus the ties at the k-th distance: ranked in one task.
    return kept.withColumn("rank", F.rank().over(Window.orderBy(F.col("dist").desc())).cast("int"))


def kmeans_shared_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means on the embeddings table; rows with id below 20 are the initial centres."""
    emb = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vec"))
    centres = K.collect_centres(emb.where(F.col("id") < 20))
    points = K.check_dimension(emb, len(centres[0][1]))
    res = K.kmeans(points, centres, MAX_ROUNDS, TOLERANCE)
    return K.centres_frame(spark, res.centres, res.n_points, res.rounds)


def approx_kmeans_sampled(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                          seed: int = 42) -> DataFrame:
    """K-means fitted on a Bernoulli sample of the points, then scored on all points.

    Rows per centre: the fitted centroid, the number of all points nearest
    to it, rounds run on the sample, the sample fraction, and, the same on
    every row, ``cost``, the total squared distance of all points to the
    fitted centres, and ``cost_bound``: the cost is at most so many times
    that of a full run, or of any other centres of that number. It is
    infinite if nothing shows that other centres would cost anything.
    """
    points, centres = _points_and_centres(spark, tables_dir)
    sample = points.sample(withReplacement=False, fraction=fraction, seed=seed)
    res = K.kmeans(sample, centres, MAX_ROUNDS, TOLERANCE)
    sums = K.round_sums(points, res.centres)
    cost = float(sum(v[1] for v in sums.values()))
    least = K.least_cost(points, len(centres), sum(v[0] for v in sums.values()))
    bound = cost / least if least else math.inf if cost else 1.0
    rows = [(cid, [float(x) for x in v], sums.get(cid, (0,))[0], res.rounds, float(fraction), cost, bound)
            for cid, v in res.centres]
    return spark.createDataFrame(
        rows, "centre_id bigint, centroid array<double>, n_points bigint, rounds int, "
              "sample_fraction double, cost double, cost_bound double")


def read_centres_folder(spark: SparkSession, path: str) -> K.Centres:
    """Centres written by ``write_centres``."""
    return K.collect_centres(K.parse_vectors(read_lines(spark, path), None))
