"""Whitening of integer vectors through their exact characteristic polynomial.

The vectors' scatter matrix is summed up in integers, so nothing is lost however far the vectors lie from zero. Its
characteristic polynomial is found modulo many primes, by reduction to Hessenberg form, and put
together by Chinese remaindering. All of its roots are real, so the sign changes of the shifted polynomial count
the roots above any number, which isolates the largest ones. Each component spans the null space that belongs to its root.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import comb, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import stored
from farebox.session import ship_package

#: Roots are found to so many bits below the sum of all of them.
ROOT_BITS = 160
#: Primes that one task reduces the matrix by at once.
PRIMES_AT_ONCE = 16


@dataclass
class Whitening:
    """What a fit keeps: ``n`` vectors with the sums ``sums`` of their differences from ``shift``, and the components."""

    n: int
    shift: np.ndarray
    sums: list[int]
    #: One unit vector a row, by falling eigenvalue of the covariance.
    components: np.ndarray
    eigenvalues: np.ndarray
    #: Each component's share of the whole variance.
    explained: np.ndarray
    #: The largest absolute entry of the fitted vectors' whitened covariance minus the identity.
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.shift) - np.array([float(Fraction(s, self.n)) for s in self.sums])

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ (self.components / np.sqrt(self.eigenvalues)[:, None]).T

    def deviations(self, rows: np.ndarray) -> list[int]:
        """The exact squared length of ``n * x - S`` for each row x, S being the sum of the fitted vectors."""
        y = rows - self.shift
        most = int(np.abs(y).max(initial=0)) * max([1, *map(abs, self.sums)], default=1)
        if most * y.shape[1] >= 2**62 or int(np.abs(y).max(initial=0)) ** 2 * y.shape[1] >= 2**62:
            y = y.astype(object)
        squares, crossed = (y * y).sum(axis=1).tolist(), (y * np.array(self.sums, dtype=y.dtype)).sum(axis=1).tolist()
        rest = sum(s * s for s in self.sums)
        return [self.n * self.n * a - 2 * self.n * b + rest for a, b in zip(squares, crossed)]


def _rows(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def _exact_products(y: np.ndarray) -> np.ndarray:
    """The product of the transposed matrix with itself, in Python integers."""
    largest = int(np.abs(y).max(initial=0)) ** 2
    if largest >= 2**52:
        y = y.astype(object)
        return y.T @ y
    total, step = np.zeros((y.shape[1], y.shape[1]), dtype=object), 2**53 // (largest + 1)
    for i in range(0, len(y), step):  # as few rows at once as floats can add up exactly
        part = y[i : i + step].astype(np.float64)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def scatter(vectors: DataFrame, shift: np.ndarray) -> tuple[int, list[int], np.ndarray]:
    """The number of vectors, the sums of their differences from ``shift``, and the sums of the products of these, all exact.

    ``vectors`` has one column of integer arrays. Each task hands on one number for each pair of dimensions.
    """
    d = len(shift)
    upper = np.triu_indices(d + 1)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d + 1, d + 1), dtype=object)
        for batch in batches:
            y = _rows(batch.column(0), d) - shift
            total += _exact_products(np.column_stack([np.ones(len(y), np.int64), y]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(upper[0]))), pa.array([int(v) for v in total[upper]], pa.decimal128(38, 0))], names=["at", "total"])

    found = vectors.mapInArrow(sums, "at bigint, total decimal(38,0)").groupBy("at").agg(F.sum("total").alias("total")).collect()
    matrix = np.zeros((d + 1, d + 1), dtype=object)
    for at, total in found:
        i, j = upper[0][at], upper[1][at]
        matrix[i, j] = matrix[j, i] = int(total)
    return matrix[0, 0], matrix[0, 1:].tolist(), matrix[1:, 1:]


def primes_below(limit: int, product: int) -> list[int]:
    """The largest primes below ``limit`` whose product exceeds ``product``."""
    root = isqrt(limit) + 1
    sieve = np.ones(root + 1, dtype=bool)
    sieve[:2] = False
    for i in range(2, isqrt(root) + 1):
        if sieve[i]:
            sieve[i * i :: i] = False
    small, found, reached, candidate = np.flatnonzero(sieve), [], 1, limit - 1
    while reached <= product:
        if (candidate % small != 0).all():
            found.append(candidate)
            reached *= candidate
        candidate -= 1
    return found


def modular_polynomials(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """The characteristic polynomial of an integer matrix modulo each prime, highest power first."""
    d, p = len(matrix), np.array(primes, np.int64)[:, None]
    h = np.stack([(matrix % q).astype(np.int64) for q in primes])
    each = np.arange(len(primes))
    for k in range(d - 2):
        pivot = k + 1 + np.argmax(h[:, k + 1 :, k] != 0, axis=1)
        h[each, pivot], h[each, k + 1] = h[each, k + 1], h[each, pivot]
        h[each, :, pivot], h[each, :, k + 1] = h[each, :, k + 1], h[each, :, pivot]
        inverse = np.array([pow(int(v), -1, q) if v else 0 for v, q in zip(h[:, k + 1, k], primes)], np.int64)[:, None]
        factor = h[:, k + 2 :, k] * inverse % p
        h[:, k + 2 :] = (h[:, k + 2 :] - factor[:, :, None] * h[:, k + 1, None, :] % p[:, :, None]) % p[:, :, None]
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2 :] * factor[:, None, :] % p[:, :, None]).sum(axis=2)) % p
    # Polynomials of the leading blocks, lowest power first; each follows from all smaller ones.
    blocks = np.zeros((len(primes), d + 1, d + 1), np.int64)
    blocks[:, 0, 0] = 1
    for k in range(d):
        weights, below = np.empty((len(primes), k + 1), np.int64), np.ones(len(primes), np.int64)
        for i in range(k, -1, -1):
            weights[:, i] = h[:, i, k] * below % p[:, 0]
            if i:
                below = below * h[:, i, i - 1] % p[:, 0]
        smaller = (weights[:, :, None] * blocks[:, : k + 1] % p[:, :, None]).sum(axis=1)
        blocks[:, k + 1, 1:] = blocks[:, k, :-1]
        blocks[:, k + 1] = (blocks[:, k + 1] - smaller) % p
    return blocks[:, d, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact characteristic polynomial of a symmetric integer matrix without negative eigenvalues, highest power first.

    Primes are dealt to tasks; what comes back is one number for each prime and power.
    """
    d, trace = len(matrix), int(np.trace(matrix))
    # The coefficients are sums of products of eigenvalues, and largest if all of these are equal.
    bound = max(comb(d, k) * (trace // d + 1) ** k for k in range(d + 1))
    primes = primes_below(2**31, 2 * bound)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mine = batch.column(0).to_pylist()
            for i in range(0, len(mine), PRIMES_AT_ONCE):
                some = mine[i : i + PRIMES_AT_ONCE]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some), pa.array(modular_polynomials(matrix, some).tolist())], names=["prime", "coefficients"])

    tasks = min(-(-len(primes) // PRIMES_AT_ONCE), spark.sparkContext.defaultParallelism)
    dealt = spark.createDataFrame([(q,) for q in primes], "prime bigint").repartition(tasks)
    found = dealt.mapInArrow(reduce, "prime bigint, coefficients array<bigint>").collect()
    modulus = 1
    for q in primes:
        modulus *= q
    total = [0] * (d + 1)
    for q, remainders in found:
        unit = modulus // q * pow(modulus // q, -1, q)
        total = [t + r * unit for t, r in zip(total, remainders)]
    half = modulus // 2
    return [(t + half) % modulus - half for t in total]


def roots_above(polynomial: list[int], a: int) -> int:
    """How many roots, each as often as it occurs, exceed ``a``; all roots must be real.

    The polynomial is shifted by ``a``. By Descartes' rule its sign changes then count its positive roots.
    """
    shifted = list(polynomial)
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += a * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int, limit: int) -> list[int]:
    """The largest positive roots, rounded up to integers, in falling order; ``limit`` is at least the largest one."""
    found: list[int] = []
    spans = [(0, limit, roots_above(polynomial, 0), 0)]  # roots above the lower and above the upper end
    while spans and len(found) < most:
        low, high, above_low, above_high = spans.pop()
        inside = above_low - above_high
        if inside == 1:
            while high - low > 1:
                middle, value = (low + high) // 2, 0
                for c in polynomial:
                    value = value * middle + c
                # Beyond every root the polynomial is positive; each root on the way down turns its sign.
                if value and (value > 0) == (above_high % 2 == 0):
                    high = middle
                else:
                    low = middle if value else middle - 1
                    high = high if value else middle
        if inside == 1 or high - low == 1:
            found += [high] * inside
        elif inside:
            middle = (low + high) // 2
            above = roots_above(polynomial, middle)
            spans += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:most]


def null_vectors(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """Unit eigenvectors of a symmetric integer matrix for its rounded eigenvalues, by inverse iteration in fixed-point numbers."""
    d, bits = len(matrix), ROOT_BITS + 32
    found: list[np.ndarray] = []
    for number, root in enumerate(roots):
        left, swaps = matrix.copy(), []
        left[np.diag_indices(d)] -= root
        for k in range(d):
            pivot = k + max(range(d - k), key=lambda i: abs(left[k + i, k]))
            swaps.append(pivot)
            left[[k, pivot]] = left[[pivot, k]]
            left[k, k] = left[k, k] or 1
            left[k + 1 :, k] = (left[k + 1 :, k] << bits) // left[k, k]
            left[k + 1 :, k + 1 :] -= left[k + 1 :, k, None] * left[None, k, k + 1 :] >> bits
        # Any start will do that isn't orthogonal to the component.
        vector = np.array([pow(i + 2, number + 3, 1009) + 1 for i in range(d)], dtype=object) << bits
        for _ in range(3):
            for k, pivot in enumerate(swaps):
                vector[[k, pivot]] = vector[[pivot, k]]
                vector[k + 1 :] -= left[k + 1 :, k] * vector[k] >> bits
            vector <<= bits
            for k in range(d - 1, -1, -1):
                vector[k] = (vector[k] - (left[k, k + 1 :] * vector[k + 1 :]).sum()) // left[k, k]
            for _ in range(2):
                vector = (vector << bits) // (isqrt(int((vector * vector).sum())) or 1)
                for other in found:  # roots may be equal
                    vector -= other * ((other * vector).sum() >> bits) >> bits
        found.append((vector << bits) // isqrt(int((vector * vector).sum())))
    return np.array([[float(Fraction(int(v), 1 << bits)) for v in vector] for vector in found]).reshape(-1, d)


def fit_whitening(vectors: DataFrame, components: int = 16, vector: str = "x") -> Whitening | None:
    """Fits up to ``components`` directions of largest variance to the distinct vectors of a table.

    ``vector`` is a column of integer arrays without nulls. If lengths differ, the vectors of the commonest length
    count (the longest such). Directions without variance are left out. ``None`` if the table is empty.
    The driver holds matrices of the vectors' dimension, whatever the number of vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    fit = stored(vectors.select(F.col(vector).alias("x")).where("x is not null").distinct(), "distinct-vectors")
    commonest = fit.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if commonest is None:
        return None
    d = commonest.d
    fit = fit.where(F.size("x") == d)
    shift = np.array(fit.agg(F.min("x")).first()[0], np.int64)
    n, sums, products = scatter(fit, shift)
    matrix = n * products - np.outer(np.array(sums, dtype=object), np.array(sums, dtype=object))
    trace = int(np.trace(matrix)) if d else 0
    model = Whitening(n, shift, sums, np.zeros((0, d)), np.zeros(0), np.zeros(0))
    if not trace:
        return model
    scale = max(0, ROOT_BITS - trace.bit_length())
    polynomial = [c << (scale * k) for k, c in enumerate(characteristic_polynomial(spark, matrix))]
    roots = largest_roots(polynomial, components, trace << scale)
    model.components = null_vectors(matrix * (1 << scale), roots)
    model.eigenvalues = np.array([float(Fraction(r, n * n << scale)) for r in roots])
    model.explained = np.array([float(Fraction(r, trace << scale)) for r in roots])
    model.identity_error = _identity_error(fit, model)
    return model


def _identity_error(fit: DataFrame, model: Whitening) -> float:
    """Measured on the fitted vectors themselves."""
    k = len(model.components)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            w = model.whitened(_rows(batch.column(0), len(model.shift)))
            total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(total.ravel())], names=["at", "total"])

    found = fit.mapInArrow(products, "at bigint, total double").groupBy("at").agg(F.sum("total")).collect()
    return max(abs(total / model.n - (at // k == at % k)) for at, total in found)


def whiten(vectors: DataFrame, model: Whitening | None, key: str = "vec_id", vector: str = "x") -> DataFrame:
    """``(key, component, deviation, whitened, explained)``: one row for each vector and component (from 1).

    ``whitened`` is the vector's difference from the mean, along the component, in standard deviations.
    ``deviation`` is the exact squared length of ``n * x - S``, which is that difference times n. Vectors that are null
    or of another length than the fitted ones give no rows, nor does a missing model. Rows that share a key stay.
    """
    schema = f"`{key}` {vectors.schema[key].dataType.simpleString()}, component int, deviation decimal(38,0), whitened double, explained double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    k, d = len(model.components), len(model.shift)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch.column(1), d)
            each = pa.array(np.repeat(np.arange(len(rows)), k))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                pa.array(model.deviations(rows), pa.decimal128(38, 0)).take(each), pa.array(model.whitened(rows).ravel()),
                pa.array(np.tile(model.explained, len(rows)))], names=[key, "component", "deviation", "whitened", "explained"])

    ship_package(vectors.sparkSession)
    return vectors.where(F.size(vector) == d).select(key, vector).mapInArrow(project, schema)
