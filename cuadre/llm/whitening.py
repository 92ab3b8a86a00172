"""Embedding whitening from an exact characteristic polynomial.

Entries become integers, so the scatter matrix of all vectors is summed without
rounding. Its characteristic polynomial is worked out modulo many primes (one
Hessenberg reduction each, dealt out as a Spark job) and put together by the
Chinese remainder theorem. Every root of it is real, so the sign changes of the
shifted polynomial count the roots above a point exactly; bisection isolates the
wanted ones to far more digits than a double holds. Inverse iteration in the same
precision gives each component. Only sums over the table (their number depends on
the dimension alone) reach the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: An entry c becomes floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 32
#: Bits to which roots and components are worked out, counted from the size of the trace.
PRECISION = 256
#: Entries of this size or more have no place in a 64-bit integer once scaled.
_LARGEST = 2.0**55


# --- exact arithmetic on the scatter matrix ---


def primes_below(limit: int) -> Iterator[int]:
    """Odd primes under 2^31, falling; the three bases decide every number of that size."""
    for n in range(limit - 1 - limit % 2, 2, -2):
        twos = ((n - 1) & (1 - n)).bit_length() - 1
        if all(_may_be_prime(n, base, twos) for base in (2, 3, 5, 7) if base < n):
            yield n


def _may_be_prime(n: int, base: int, twos: int) -> bool:
    x = pow(base, (n - 1) >> twos, n)
    return x == 1 or any(pow(x, 1 << i, n) == n - 1 for i in range(twos))


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo the prime p, constant first, by reduction to Hessenberg form."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(1, d - 1):
        rows = np.flatnonzero(h[k:, k - 1])
        if not len(rows):
            continue
        pivot = k + rows[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factor = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factor[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factor % p).sum(1)) % p
    leading = np.zeros((d + 1, d + 1), np.int64)  # row k: the polynomial of the leading k x k block
    leading[0, 0] = 1
    for k in range(d):
        weights = np.empty(k + 1, np.int64)
        below = 1
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * below % p
            below = below * int(h[i, i - 1]) % p if i else 0
        leading[k + 1] = -(weights[:, None] * leading[: k + 1] % p).sum(0) % p
        leading[k + 1, 1:] = (leading[k + 1, 1:] + leading[k, :-1]) % p
    return leading[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), constant first, for an integer matrix without negative eigenvalues."""
    d, trace = len(matrix), int(np.trace(matrix))
    bits = d * (trace // d + 2).bit_length() + 2  # the coefficients' sizes add up to at most (1 + trace / d)^d
    primes = list(itertools.islice(primes_below(1 << 31), bits // 30 + 1))

    def residues(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p).tolist() for p in batch["p"]]
            yield pd.DataFrame({"p": batch["p"], "residues": found})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
    product, out = 1, [0] * (d + 1)
    for p, found in rows.mapInPandas(residues, "p long, residues array<long>").collect():
        inverse = pow(product, -1, p)
        out = [a + product * ((r - a) * inverse % p) for a, r in zip(out, found)]
        product *= p
    return [-c if (c := product - a) < a else a for a in out]


def roots_above(coefficients: list[int], at: int) -> int:
    """Number of roots above ``at`` of a polynomial that has real roots only (Descartes' rule is exact for these)."""
    c = list(coefficients)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += at * c[j + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def nth_root(coefficients: list[int], n: int, top: int) -> tuple[int, int, int]:
    """The n-th largest root, to the integer below it; its place among equal ones, and their number.

    0 if fewer than n roots lie between 0 and ``top``, which no root exceeds.
    """
    low, high, above_low, above_high = 0, top, roots_above(coefficients, 0), 0
    if above_low < n:
        return 0, 0, 1
    while high - low > 1 and above_low - above_high > 1:
        middle = (low + high) // 2
        count = roots_above(coefficients, middle)
        if count >= n:
            low, above_low = middle, count
        else:
            high, above_high = middle, count
    while high - low > 1:  # one root is left; the polynomial changes its sign there only
        middle = (low + high) // 2
        value = _value(coefficients, middle)
        if not value:
            return middle, 0, 1
        if (value > 0) == (above_high % 2 == 0):
            high = middle
        else:
            low = middle
    return low, n - above_high - 1, above_low - above_high


def _value(coefficients: list[int], at: int) -> int:
    out = 0
    for c in reversed(coefficients):
        out = out * at + c
    return out


def null_vectors(matrix: np.ndarray, count: int) -> np.ndarray:
    """``count`` orthogonal unit vectors that an all but singular symmetric integer matrix takes to nearly nothing."""
    a, d, f = matrix.copy(), len(matrix), PRECISION
    order = np.arange(d)
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        a[k, k] = a[k, k] or 1
        a[k + 1 :, k] = (a[k + 1 :, k] << f) // a[k, k]
        a[k + 1 :, k + 1 :] -= (a[k + 1 :, k, None] * a[k, k + 1 :]) >> f
    start = np.random.Generator(np.random.PCG64(1)).integers(1 << 20, 1 << 40, (count, d))
    found: list[np.ndarray] = []
    for row in start:
        v = row.astype(object) << (f - 40)
        for _ in range(3):
            v = v[order]
            for k in range(d):
                v[k + 1 :] -= (a[k + 1 :, k] * v[k]) >> f
            for k in range(d - 1, -1, -1):
                v[k] = (v[k] << f) // a[k, k]
                v[:k] -= (a[:k, k] * v[k]) >> f
            for other in found:
                v = v - other * (v @ other) // (other @ other)
            v = (v << f) // max(np.abs(v).max(), 1)
        found.append(v)
    out = np.array([[x / (1 << f) for x in v] for v in found])
    return out / np.linalg.norm(out, axis=1, keepdims=True)


# --- sums over the table ---


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is whole: not null or empty, every entry a finite number, and of the commonest length."""
    whole = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < _LARGEST, F.lit(False)))
    rows = vectors.where((F.size(column) > 0) & whole)
    lengths = rows.groupBy(F.size(column).alias("length")).count()
    commonest = lengths.orderBy(F.desc("count"), "length").first()
    return rows.where(F.size(column) == (commonest["length"] if commonest else 0))


def _block(column: pa.Array) -> np.ndarray:
    """Entries of a batch of vectors as integers, without the offset."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).astype(np.int64).reshape(len(column), -1)


def _products(block: np.ndarray) -> np.ndarray:
    """Exact sums of the products of all pairs of columns."""
    if float(np.abs(block).max()) ** 2 * len(block) < 2.0**53:
        floats = block.astype(np.float64)
        return (floats.T @ floats).astype(np.int64).astype(object)
    return block.astype(object).T @ block.astype(object)


def scatter(vectors: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sum, and n times the sum of products less the product of sums: n^2 times the covariance."""

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, 0, 0
        for batch in batches:
            if len(batch):
                block = _block(batch.column(0))
                n, sums, products = n + len(block), sums + block.astype(object).sum(0), products + _products(block)
        if n:
            rows, columns = np.triu_indices(len(sums))
            totals = [n, *sums, *products[rows, columns]]
            cells = pa.array([Decimal(int(t)) for t in totals], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(totals)), pa.int32()), cells], names=["cell", "total"])

    cells = vectors.select(column).mapInArrow(partial, "cell int, total decimal(38,0)").groupBy("cell").agg(F.sum("total"))
    totals = [int(t) for _, t in sorted(cells.collect())]
    if not totals:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    n = totals[0]
    d = int((np.sqrt(8 * len(totals) + 1) - 3) / 2)
    sums, products = np.array(totals[1 : d + 1], object), np.zeros((d, d), object)
    products[np.triu_indices(d)] = totals[d + 1 :]
    products = np.where(np.tri(d, k=-1, dtype=bool), products.T, products)
    return n, sums, n * products - np.outer(sums, sums)


@dataclass
class Whitening:
    """What projects vectors: their number and sum, and the components with their variances, largest first."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fit(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Principal components of all ``vectors`` (see :func:`usable`), at most ``components``.

    Components without any variance are left as zeros with variance 0.
    """
    spark = vectors.sparkSession
    n, sums, matrix = scatter(vectors, column)
    count, trace = min(components, len(sums)), int(np.trace(matrix)) if n else 0
    if not trace:
        return Whitening(n, sums, np.zeros((count, len(sums))), np.zeros(count), np.zeros(count))
    polynomial = characteristic_polynomial(spark, matrix)
    shift = max(0, PRECISION - trace.bit_length())
    d = len(matrix)
    scaled = [c << shift * (d - i) for i, c in enumerate(polynomial)]  # its roots are 2^shift times as large

    def solve(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for k in batch["id"]:
                root, place, equal = nth_root(scaled, int(k) + 1, (trace << shift) + 1)
                if not root:
                    rows.append((k, 0.0, 0.0, [0.0] * d))
                    continue
                vector = null_vectors((matrix << shift) - root * np.eye(d, dtype=int).astype(object), equal)[place]
                vector *= np.sign(vector[np.abs(vector).argmax()])
                rows.append((k, root / (n * n << shift), root / (trace << shift), vector.tolist()))
            yield pd.DataFrame(rows, columns=["id", "variance", "explained", "vector"])

    tasks = min(count, spark.sparkContext.defaultParallelism)
    found = spark.range(0, count, 1, tasks).mapInPandas(solve, "id long, variance double, explained double, vector array<double>")
    _, variances, explained, vectors_ = zip(*sorted(found.collect()))
    return Whitening(n, sums, np.array(vectors_), np.array(variances), np.array(explained))


def whiten(vectors: DataFrame, model: Whitening, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Whitened form of each vector: id, deviation decimal(38,0), whitened array<double>.

    ``deviation`` is the exact sum over dimensions of (n x - S)^2. An entry of
    ``whitened`` is null where its component has no variance. Rows stand alone,
    so repeated rows and null ids are returned as they come.
    """
    deviations = np.sqrt(np.where(model.variances > 0, model.variances, np.nan))
    to_white = (model.components / deviations[:, None]).T

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            block = _block(batch.column(1))
            widest = float(np.abs(block).max()) * model.n + float(np.abs(model.sums).max())
            exact = widest * widest * block.shape[1] < 2.0**62
            centred = (block if exact else block.astype(object)) * model.n - model.sums.astype(np.int64 if exact else object)
            squares = pa.array([Decimal(int(s)) for s in (centred * centred).sum(1)], pa.decimal128(38, 0))
            white = (centred / model.n).astype(np.float64) @ to_white
            values = pa.array(white.ravel(), mask=np.isnan(white.ravel()))
            ends = pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1])
            arrays = pa.ListArray.from_arrays(ends, values)
            yield pa.RecordBatch.from_arrays([batch.column(0), squares, arrays], names=[id_column, "deviation", "whitened"])

    rows = vectors.select(F.col(id_column).cast("long"), column)
    return rows.mapInArrow(project, f"`{id_column}` long, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame) -> float:
    """Largest entry, without sign, of the covariance of ``whitened`` minus the identity; components without variance don't count."""

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                block = np.nan_to_num(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1))
                total = total + np.vstack((block.T @ block, block.sum(0), np.full(block.shape[1], len(block))))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["cell", "total"])

    cells = whitened.select("whitened").mapInArrow(partial, "cell int, total double").groupBy("cell").agg(F.sum("total"))
    totals = np.array([t for _, t in sorted(cells.collect())])
    if not len(totals):
        return 0.0
    k = int(np.sqrt(len(totals) + 1)) - 1
    totals = totals.reshape(k + 2, k)
    mean = totals[k] / totals[k + 1]
    covariance = totals[:k] / totals[k + 1] - np.outer(mean, mean)
    varying = np.diag(covariance) > 0
    return float(np.abs((covariance - np.eye(k))[np.ix_(varying, varying)]).max(initial=0.0))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per whole vector and component: its whitened value, with figures of the fit.

    ``deviation`` is null where it doesn't fit 64 bits (from some hundred million vectors on).
    """
    vectors = usable(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "embedding")
    model = fit(vectors)
    rows = whiten(vectors, model)
    explained = F.array(*map(F.lit, model.explained.tolist())) if len(model.explained) else F.lit(None).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(identity_error(rows)).alias("identity_error"),
    )
