"""A quality classifier trained from few labels by co-training.

A document is good if it passes every target it is judged by, such as being
well written and being free of abuse. Each target has a classifier and a
threshold of its own, so a few words of abuse in a good text are not outweighed.

Two views describe a document: its text, and what its page says about it
(language, source, length). Each has its own logistic regression over the terms
that mark the target, weighted by how strongly they do. In each round, the
documents without a label that one view is surest of, a share of each class, join
the training rows of the other view. They weigh as much as the teaching view beats
guessing on labelled rows kept aside: a view that knows little teaches little. On
the same rows, a last small regression calibrates the two views' scores and weighs them.

Training reads every document, with a label or without; every document is scored.
Terms are kept as 32-bit hashes, a fraction of the size of the text; among millions
of terms, hardly any of those that mark a target shares its hash.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices, VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.storage import setting, stored, stored_meanwhile

VIEWS = ("content", "page")
PARTS = 4  # of the training rows, joined to their labels one after another
ROWS_AT_ONCE = 500  # whose terms a Python worker looks up together
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def content_terms(text: str) -> Column:
    """Lower-case words and runs of other characters, and how often words repeat for a text of this length."""
    found = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(r"([\p{L}\p{M}]+|[^\p{L}\p{M}\s]+)"), 1)

    def with_variety(terms: Column) -> Column:
        variety = F.floor(10 * F.size(F.array_distinct(terms)) / F.greatest(F.size(terms), F.lit(1)))
        return F.concat(terms, F.array(F.concat_ws(" ", F.lit("#variety"), variety, F.floor(F.log2(F.size(terms) + 1)))))

    return F.transform(F.array(found), with_variety)[0]  # the lambda's variable keeps the terms from being searched again


def page_terms(categories: list[str], numbers: list[str]) -> Column:
    """``name=value`` for each category and ``name~magnitude`` for each number; nulls are a value of their own."""
    named = lambda c, sign, value: F.concat(F.lit(c + sign), F.coalesce(value.cast("string"), F.lit("null")))
    return F.array(*[named(c, "=", F.col(c)) for c in categories],
                   *[named(c, "~", F.floor(F.log2(F.abs(F.col(c)) + 1))) for c in numbers])


def term_hashes(terms: Column) -> Column:
    """The distinct hashes of an array of terms."""
    return F.array_distinct(F.transform(terms, lambda term: F.hash(term)))


def _few_at_once(function: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    """``function`` applied to a batch a few rows at a time, as its arrays take many times the memory of the rows."""
    def whole(rows: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(rows.slice(i, ROWS_AT_ONCE)) for i in range(0, max(len(rows), 1), ROWS_AT_ONCE)])
    return whole


@dataclass
class View:
    """A logistic regression over the presence of chosen terms, each times its weight.

    ``column`` holds a row's term hashes; ``terms`` are the chosen ones in ascending order.
    """

    column: str
    terms: np.ndarray
    weights: np.ndarray
    coefficients: np.ndarray | None = None
    intercept: float = 0.0

    def _found(self, hashes: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The places in ``terms`` of all rows' terms that are among them, and where each row's begin and end."""
        flat = hashes.flatten().to_numpy()
        at = np.searchsorted(self.terms[:-1], flat)  # the last one for all above the others
        known = self.terms[at] == flat
        rows = np.concatenate(([0], np.cumsum(hashes.value_lengths().fill_null(0).to_numpy())))
        return at[known], np.concatenate(([0], np.cumsum(known)))[rows]

    def weighted(self) -> Column:
        """A row's vector of weights, 0 for terms it has not."""
        def vectors(hashes: pa.Array) -> pa.Array:
            at, edges = self._found(hashes)
            order = np.lexsort((at, np.repeat(np.arange(len(hashes)), np.diff(edges))))
            edges = pa.array(edges.astype(np.int32))
            lists = [pa.ListArray.from_arrays(edges, pa.array(v)) for v in (at[order].astype(np.int32), self.weights[at[order]])]
            same = [pa.array(np.full(len(hashes), v, kind)) for v, kind in ((0, np.int8), (len(self.terms), np.int32))]
            return pa.StructArray.from_arrays([*same, *lists], names=VectorUDT.sqlType().names)
        return F.arrow_udf(_few_at_once(vectors), VectorUDT())(self.column)

    def with_odds(self, rows: DataFrame, odds: str) -> DataFrame:
        def log_odds(hashes: pa.Array) -> pa.Array:
            at, edges = self._found(hashes)
            row = np.repeat(np.arange(len(hashes)), np.diff(edges))
            return pa.array(self.intercept + np.bincount(row, (self.weights * self.coefficients)[at], len(hashes)))
        return rows.withColumn(odds, F.arrow_udf(_few_at_once(log_odds), "double")(self.column))


@dataclass
class Target:
    """Judges documents by one label; without both classes among the labels, ``views`` is empty and every document scores ``base``."""

    views: dict[str, View]
    weights: tuple[float, ...] = ()
    intercept: float = 0.0
    threshold: float = 0.0
    base: float | None = None


@dataclass
class QualityModel:
    """Scores documents by each target; those that pass all of them are good.

    ``trained_on`` holds the key and the term hashes of the training documents.
    """

    terms: dict[str, Column]
    targets: list[Target]
    trained_on: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``quality_score``, the probability of the target that the document meets least, and ``good``.

        The two views' log-odds, again the lowest of all targets, are there as
        ``content_odds`` and ``page_odds``. Columns of these names are an error.
        """
        new = {"quality_score", "good", *(f"{view}_odds" for view in VIEWS)}
        if clash := new & {c.lower() for c in docs.columns}:
            raise ValueError(f"columns {sorted(clash)} exist")
        return self._scored(docs.select(F.struct("*").alias("doc"), *[term_hashes(self.terms[v]).alias(v) for v in VIEWS]))

    def score_trained(self) -> DataFrame:
        """As ``score`` for the key of each training document, whose terms need not be found again."""
        return self._scored(self.trained_on.select(F.struct(*[c for c in self.trained_on.columns if c not in VIEWS]).alias("doc"), *VIEWS))

    def _scored(self, rows: DataFrame) -> DataFrame:
        scores, passes = [F.lit(None).cast("double")] * 2, F.lit(True)  # least() takes two columns or more and skips nulls
        odds = {view: [F.lit(None).cast("double")] * 2 for view in VIEWS}
        for i, target in enumerate(self.targets):
            if not target.views:
                scores.append(F.lit(target.base).cast("double"))
                continue
            rows, total = _scored(rows, target.views, i), F.lit(target.intercept)
            for view, weight in zip(VIEWS, target.weights):
                odds[view].append(F.col(f"{view}_odds_{i}"))
                total += weight * odds[view][-1]
            scores.append(1 / (1 + F.exp(-total)))
            passes &= scores[-1] >= target.threshold
        return rows.select("doc.*", *[F.least(*odds[v]).alias(f"{v}_odds") for v in VIEWS],
                           F.least(*scores).alias("quality_score"), passes.alias("good"))


def _scored(rows: DataFrame, views: dict[str, View], target: int) -> DataFrame:
    for name, view in views.items():
        rows = view.with_odds(rows, f"{name}_odds_{target}")
    return rows


def _few_tasks(rows: DataFrame) -> DataFrame:
    """``rows`` in no more tasks than run at once, for work in which each task has a fixed cost or sends a result of its own."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def marking_terms(rows: DataFrame, terms: str, most: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """The terms that tell the classes of ``label`` (0, 1) apart, ascending, and their weights: the log of the odds ratio, at most 1.

    ``terms`` is an array of hashes without repeats; each row counts ``trust`` times. A term counts if the root of its
    likelihood ratio statistic exceeds 3, so that rare words of the training rows
    cannot stand in for those that tell; at least the strongest term counts.
    """
    ones, others = F.sum(F.col("label") * F.col("trust")), F.sum((1 - F.col("label")) * F.col("trust"))
    n_one, n_other = (float(n or 0) for n in rows.agg(ones, others).first())
    each = _few_tasks(rows).select("label", "trust", F.explode(terms).alias("term")).groupBy("term").agg(ones.alias("one"), others.alias("other"))
    one, other = F.col("one"), F.col("other")
    having = (one + other) / (n_one + n_other)
    cells = [(one, n_one * having), (other, n_other * having), (n_one - one, n_one * (1 - having)), (n_other - other, n_other * (1 - having))]
    strength = 2 * sum((F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0) for seen, expected in cells), F.lit(0.0))
    odds = F.abs(F.log((one + 0.5) / (n_one - one + 0.5)) - F.log((other + 0.5) / (n_other - other + 0.5)))
    found = each.select("term", strength.alias("strength"), odds.alias("odds")).orderBy(F.desc("strength"), "term").limit(most)
    found = stored(found, "quality").collect()  # which frees the disk that counting all terms took
    found = [r for r in found if r["strength"] > 9] or found[:1]
    found.sort(key=lambda r: r["term"])
    odds = np.array([r["odds"] for r in found])
    return np.array([r["term"] for r in found], np.int32), odds / (odds.max() or 1.0)


def best_threshold(rows: DataFrame) -> float:
    """The score that parts the classes best: the share of good rows at or above it plus that of the others below it.

    ``rows`` has ``score``, its ``log_odds`` and ``label``. The threshold lies midway
    between two rows' scores; 0 where no score does better than keeping all. Scores are
    summed up in steps of log-odds, so that no task has to hold them all.
    """
    ones, others = F.sum("label"), F.sum(1 - F.col("label"))
    n_one, n_other = rows.agg(ones, others).first()
    each = rows.groupBy("score").agg(ones.alias("one"), others.alias("other"), F.floor(20 * F.min("log_odds")).alias("step"))
    steps = each.groupBy("step").agg(F.sum("one").alias("one_before"), F.sum("other").alias("other_before"))
    lower = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.select("step", *[F.coalesce(F.sum(c).over(lower), F.lit(0.0)).alias(c) for c in ("one_before", "other_before")])
    up_to = Window.partitionBy("step").orderBy("score")
    one, other = (F.sum(c).over(up_to) + F.col(f"{c}_before") for c in ("one", "other"))
    gains = each.join(steps, "step").select("score", (other / n_other - one / n_one).alias("gain"))
    gain, below = gains.agg(F.max(F.struct("gain", -F.col("score")))).first()[0]
    if gain <= 1e-9:
        return 0.0
    return (rows.where(F.col("score") > -below).agg(F.min("score")).first()[0] - below) / 2


def _fit_view(rows: DataFrame, terms: str) -> View:
    """A model from ``rows``: the view's terms, ``label`` and ``trust``, the row's weight."""
    view = View(terms, *marking_terms(rows, terms))
    regression = LogisticRegression(featuresCol="weighted", weightCol="trust", regParam=0.001, standardization=False, maxIter=30)
    with stored_meanwhile(rows.select(view.weighted().alias("weighted"), "label", "trust"), "quality") as weighted:
        model = regression.fit(_few_tasks(weighted))
    view.coefficients, view.intercept = model.coefficients.toArray(), float(model.intercept)
    return view


@dataclass
class Lesson:
    """What a view teaches: class 1 from log-odds ``high`` on and class 0 up to ``low``, with the trust in each (0 to 1)."""

    low: float
    high: float
    trust: tuple[float, float]

    def label(self, odds: Column) -> Column:
        """The class taught to a row; null where the view is not sure enough."""
        return F.when((odds >= self.high) & (odds > self.low), 1.0).when((odds <= self.low) & (odds < self.high), 0.0)


def lesson(scores: DataFrame, odds: str, share: float) -> Lesson | None:
    """What the view behind column ``odds`` can teach; None without rows to teach.

    ``scores`` has ``label`` (null: to be taught) and ``aside``. The surest
    ``share`` of each class is taught, the classes as frequent as among labelled
    rows. Trust is how far the class's frequency among the rows aside that the view
    is as sure of exceeds that among all: 1 if all are of the class, 0 if no more than usual.
    """
    usual = scores.agg(F.avg("label")).first()[0]
    cuts = scores.where("label is null").agg(F.percentile_approx(odds, [share * (1 - usual), 1 - share * usual])).first()[0]
    if cuts is None:
        return None
    taught = Lesson(*cuts, (0.0, 0.0))
    checked = scores.where("label is not null and aside").groupBy(taught.label(F.col(odds)).alias("taught")).agg(
        F.count("*").alias("rows"), F.sum("label").alias("ones")).where("taught is not null").collect()
    trust = [0.0, 0.0]
    for r in checked:
        of_class, expected = (r["ones"], usual) if r["taught"] else (r["rows"] - r["ones"], 1 - usual)
        found = (of_class + expected) / (r["rows"] + 1)  # one more row of the usual kind, so that few rows prove little
        trust[int(r["taught"])] = max(0.0, (found - expected) / (1 - expected))
    return Lesson(*cuts, tuple(trust))


def _fit_target(sample: DataFrame, target: int, rounds: int, share: float) -> Target:
    """Co-trains the views on column ``label_<target>`` of ``sample``."""
    label, odds = F.col(f"label_{target}"), {v: f"{v}_odds_{target}" for v in VIEWS}
    views: dict[str, View] = {}
    learnt: dict[str, Lesson | None] = {}
    by_content = None
    for _ in range(rounds):
        seen, lessons = dict.fromkeys(VIEWS, sample), dict.fromkeys(VIEWS)
        if views:
            if by_content is None:  # the texts' terms are many, so they are read again only for a new model
                by_content = stored(views["content"].with_odds(sample, odds["content"]).drop("content"), "quality")
            scored = stored(views["page"].with_odds(by_content, odds["page"]), "quality")
            seen = {"content": views["page"].with_odds(sample, odds["page"]), "page": scored}
            scores = scored.select(*odds.values(), label.alias("label"), "aside")
            lessons = {v: lesson(scores, odds[v], share) for v in VIEWS}
            lessons = {v: taught if taught and any(taught.trust) else None for v, taught in lessons.items()}
        stale = [(view, other) for view, other in (VIEWS, VIEWS[::-1]) if view not in views or lessons[other] != learnt[view]]
        if not stale:
            break  # the same rows would give the same models
        for view, other in stale:
            rows = seen[view].where(label.isNotNull() & ~F.col("aside")).select(view, label.alias("label"), F.lit(1.0).alias("trust"))
            if taught := lessons[other]:
                others = seen[view].where(label.isNull()).select(view, taught.label(F.col(odds[other])).alias("label"))
                trust = F.when(F.col("label") == 1, taught.trust[1]).otherwise(taught.trust[0])
                rows = rows.union(others.withColumn("trust", trust).where("label is not null and trust > 0"))
            views[view], learnt[view] = _fit_view(rows, view), lessons[other]
            by_content = None if view == "content" else by_content
    aside = _scored(sample.where(label.isNotNull() & F.col("aside")), views, target)
    aside = VectorAssembler(inputCols=list(odds.values()), outputCol="odds").transform(aside)
    aside = _few_tasks(stored(aside.select("odds", label.alias("label")), "quality"))
    never_against = Matrices.dense(1, len(VIEWS), [0.0] * len(VIEWS))  # no view counts against its own verdict
    last = LogisticRegression(featuresCol="odds", maxIter=30, regParam=0.001, lowerBoundsOnCoefficients=never_against).fit(aside)
    total = vector_to_array("rawPrediction")[1].alias("log_odds")
    threshold = best_threshold(stored(last.transform(aside).select(vector_to_array("probability")[1].alias("score"), total, "label"), "quality"))
    return Target(views, tuple(map(float, last.coefficients)), float(last.intercept), threshold)


def train(docs: DataFrame, labels: DataFrame, key: str, terms: dict[str, Column], targets: tuple[str, ...] = ("label",),
          rounds: int = 3, share: float = 0.25) -> QualityModel:
    """A model from ``labels``: ``key`` and a column for each of ``targets`` (1 good, 0 not; nulls are no label).

    ``terms`` gives each view's features as an array of strings. All of ``docs`` are
    used; the hash of the key decides which are kept aside. In each of ``rounds``
    after the first, each view teaches the ``share`` of the unlabelled documents that
    it is surest of. Each target's threshold is the one that does best on the
    rows kept aside, where good rows lost and others passed count alike.
    """
    names = [f"label_{i}" for i in range(len(targets))]
    known = labels.groupBy(key).agg(*[F.min(t).cast("double").alias(name) for t, name in zip(targets, names)])
    known = stored(known.toDF("labelled", *names), "quality")  # its size is then known, and a small one is sent to the terms
    aside = F.pmod(F.xxhash64(key, F.lit(1)), F.lit(4)) == 0
    rows = docs.select(key, *[term_hashes(terms[v]).alias(v) for v in VIEWS], aside.alias("aside"))
    part = F.pmod(F.xxhash64(rows[key], F.lit(2)), F.lit(PARTS))
    parts = [rows.where(part == i).join(known, rows[key] == known["labelled"], "left").select(rows[key], *VIEWS, "aside", *names)
             for i in range(PARTS)]
    sample = stored(parts[0], "quality", *parts[1:])
    counts = sample.groupBy(*names, "aside").count().collect()
    model = QualityModel(terms, [], sample.select(key, *VIEWS))
    sample = sample.select(*VIEWS, "aside", *names)
    for i, name in enumerate(names):
        if len({(r[name], r["aside"]) for r in counts if r[name] is not None}) == 4:
            with setting(docs.sparkSession, BATCH_ROWS, str(ROWS_AT_ONCE)):  # rows hold hundreds of terms, so whole batches would take much memory
                model.targets.append(_fit_target(sample, i, rounds, share))
        else:
            good, all_ = (sum(r["count"] for r in counts if r[name] in wanted) for wanted in ((1,), (0, 1)))
            model.targets.append(Target({}, base=good / all_ if all_ else None))
    return model
