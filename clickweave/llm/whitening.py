"""Embedding whitening: vectors as uncorrelated components of unit variance.

Vectors hold whole numbers, so sums over them are exact however many there are
and in whatever order tasks add them up.  From there:

1. the scatter matrix ``n * sum(x x') - S S'`` is exact too, and its
   characteristic polynomial has whole coefficients.  They are found modulo
   many primes, each by reduction to Hessenberg form, and put together by
   Chinese remaindering;
2. all roots are real, so the signs of the coefficients around a point tell how
   many roots lie above it.  That isolates the largest roots, which bisection
   then narrows to :data:`ROOT_BITS` bits behind the point;
3. a step of inverse iteration with such a root gives its component.

Spark adds up the vectors, spreads primes and components over tasks, and
projects the vectors.  The driver holds one matrix, whose size depends on the
number of dimensions alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.session import ship_code

#: Bits behind the binary point to which roots are known.
ROOT_BITS = 128
#: Entries must be smaller, so that sums over 2^40 vectors fit 38 digits.
ENTRY_LIMIT = 1 << 40
#: Primes that one task takes.
PRIMES_PER_TASK = 32
#: What one unit of an embedding becomes, and what is added so that entries are positive.
STEPS, OFFSET = 64, 1_000_000

def usable(vector: Column) -> Column:
    """Whether a vector of numbers is there and has neither missing nor
    infinite entries, nor any of :data:`ENTRY_LIMIT` or more."""
    limit = float(ENTRY_LIMIT)
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: F.coalesce((x > -limit) & (x < limit) & ~F.isnan(x.cast("double")), F.lit(False)))


def scatter(vectors: DataFrame, size: int) -> tuple[int, list[int], np.ndarray]:
    """How many vectors of ``size`` entries ``vector array<bigint>`` holds, their
    exact sums S, and the matrix ``n * sum(x x') - S S'`` of whole numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, total = None, 0
        for batch in batches:
            rows = batch.column("vector").flatten().to_numpy().reshape(-1, size)
            if not len(rows):
                continue
            pivot = rows[0].copy() if pivot is None else pivot
            rows = np.column_stack([np.ones(len(rows), np.int64), rows - pivot])
            # Products of doubles are exact while their sum stays below 2^53.
            exact = int(np.abs(rows).max()) ** 2 * len(rows) < 1 << 53
            rows = rows.astype(float if exact else object)
            product = rows.T @ rows
            total = total + (product.astype(np.int64) if exact else product).astype(object)
        if pivot is not None:
            back = np.eye(size + 1, dtype=np.int64).astype(object)
            back[1:, 0] = pivot.tolist()
            total = back.dot(total).dot(back.T)
            i, j = np.triu_indices(size + 1)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(map(Decimal, total[i, j]), pa.decimal128(38, 0))],
                                             names=["i", "j", "total"])

    ship_code()
    sums = vectors.select("vector").mapInArrow(run, "i long, j long, total decimal(38,0)") \
        .groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)")).collect()
    products = np.zeros((size + 1, size + 1), object)
    for i, j, total in sums:
        products[i, j] = products[j, i] = int(total)
    n, first = products[0, 0], products[0, 1:]
    return n, first.tolist(), n * products[1:, 1:] - np.outer(first, first)


def primes_below(limit: int) -> Iterator[int]:
    """Primes from ``limit`` down, for limits up to three thousand million."""
    def is_prime(n: int) -> bool:
        twos = (n - 1 & 1 - n).bit_length() - 1

        def passes(base: int) -> bool:
            power = pow(base, n - 1 >> twos, n)
            return power == 1 or any(pow(power, 1 << k, n) == n - 1 for k in range(twos))
        return all(map(passes, (2, 3, 5, 7)))

    return filter(is_prime, range(limit - 1 - limit % 2, 10, -2))


def polynomials_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients, from the constant up, of the characteristic polynomial of a
    matrix of whole numbers, modulo each of ``primes`` (below 2^31)."""
    p, size, every = primes[:, None], len(matrix), np.arange(len(primes))
    h = np.stack([(matrix % int(q)).astype(np.int64) for q in primes])

    def inverse(x: np.ndarray) -> np.ndarray:
        return np.array([pow(int(a), -1, int(q)) if a else 0 for a, q in zip(x, primes)])

    for k in range(size - 2):
        pivot = k + 1 + (h[:, k + 1:, k] != 0).argmax(1)
        for view in (h, h.transpose(0, 2, 1)):  # swap the rows, then the columns
            view[every, k + 1], view[every, pivot] = view[every, pivot].copy(), view[every, k + 1].copy()
        factor = h[:, k + 2:, k] * inverse(h[:, k + 1, k])[:, None] % p
        h[:, k + 2:] = (h[:, k + 2:] - factor[:, :, None] * h[:, None, k + 1] % p[:, :, None]) % p[:, :, None]
        for i in range(size - k - 2):
            h[:, :, k + 1] = (h[:, :, k + 1] + h[:, :, k + 2 + i] * factor[:, i, None] % p) % p
    found = np.zeros((size + 1, len(primes), size + 1), np.int64)
    found[0, :, 0] = 1
    for k in range(size):
        found[k + 1, :, 1:] = found[k, :, :-1]
        found[k + 1] = (found[k + 1] - h[:, k, k, None] * found[k] % p) % p
        below = np.ones(len(primes), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % primes
            found[k + 1] = (found[k + 1] - (below * h[:, i, k] % primes)[:, None] * found[i] % p) % p
    return found[size]


def characteristic_polynomial(spark, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, from the constant up, of the characteristic
    polynomial of a symmetric matrix of whole numbers with no negative root."""
    size, trace = len(matrix), int(np.trace(matrix))
    # The roots add up to the trace, so no coefficient exceeds those of (1 + trace / size)^size.
    bits = size * ((trace // size + 2).bit_length() + 1) + 2
    stream = primes_below(1 << 31)
    primes = [next(stream) for _ in range(bits // 30 + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = polynomials_modulo(matrix, batch.column("prime").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("prime"), pa.array(found.tolist(), pa.list_(pa.int64()))],
                                             names=["prime", "coefficients"])

    ship_code()
    residues = spark.createDataFrame([(p,) for p in primes], "prime long") \
        .repartition(-(-len(primes) // PRIMES_PER_TASK)).mapInArrow(run, "prime long, coefficients array<long>").collect()
    whole, product = [0] * (size + 1), 1
    for prime, residue in residues:
        step = pow(product, -1, prime)
        whole = [x + product * ((r - x) * step % prime) for x, r in zip(whole, residue)]
        product *= prime
    return [x - product if 2 * x > product else x for x in whole]


def largest_roots(polynomial: list[int], wanted: int, bits: int = ROOT_BITS) -> list[tuple[int, int]]:
    """The ``wanted`` largest positive roots, repeated ones included, of a
    polynomial that has real roots only: ``(root, times)``, falling.  A root is
    its whole part after a shift by ``bits`` bits."""
    polynomial = polynomial[next(i for i, c in enumerate(polynomial) if c):]  # without roots at zero
    degree = len(polynomial) - 1
    shifted = [c << bits * (degree - i) for i, c in enumerate(polynomial)]

    def above(point: int) -> int:
        """How many roots lie above a point: by Descartes' rule, which is exact
        if all roots are real, the sign changes of the polynomial moved there."""
        moved = shifted.copy()
        for i in range(degree):
            for j in range(degree - 1, i - 1, -1):
                moved[j] += point * moved[j + 1]
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def value(point: int) -> int:
        total = 0
        for c in reversed(shifted):
            total = total * point + c
        return total

    top = 1 << max(1, (-shifted[-2]).bit_length() if degree else 1)  # above the sum of all roots
    found, held, open_ranges = [], 0, [(0, top, degree, 0)]
    while open_ranges and held < wanted:
        low, high, more, fewer = open_ranges.pop()  # roots above low, and above high
        if more == fewer:
            continue
        if more - fewer == 1:
            sign = 1 - fewer % 2 * 2  # of the polynomial between the root and high
            while high - low > 1:
                middle = (low + high) // 2
                if value(middle) * sign >= 0:
                    high = middle
                else:
                    low = middle
        if high - low == 1:
            found.append((low, more - fewer))
            held += more - fewer
            continue
        middle = (low + high) // 2
        between = above(middle)
        open_ranges += [(low, middle, more, between), (middle, high, between, fewer)]
    return found


def null_space(matrix: np.ndarray, root: int, times: int, bits: int = ROOT_BITS) -> np.ndarray:
    """Unit vectors, one a row, that the symmetric ``matrix`` stretches by a root
    of :func:`largest_roots`.

    One step of inverse iteration from random vectors, in whole numbers with
    ``2 * bits`` bits behind the point.  It starts half a bit beside the root,
    so all other components shrink below what a double can hold."""
    size, point = len(matrix), 2 * bits
    left = matrix * (1 << point)
    left[np.diag_indices(size)] -= (2 * root + 1) << (point - bits - 1)
    start = np.random.default_rng(size).integers(-1 << 30, 1 << 30, (size, times)).astype(object) * (1 << point)
    rows = np.column_stack([left, start])
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(rows[k:, k])))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k + 1:, k:] -= rows[k + 1:, k, None] * rows[k, k:] // rows[k, k]
    found = np.zeros((size, times), object)
    for k in range(size - 1, -1, -1):
        found[k] = (rows[k, size:] * (1 << point) - rows[k, k + 1:size].dot(found[k + 1:])) // rows[k, k]
    unit = [[float(Fraction(int(x), int(max(map(abs, column))))) for x in column] for column in found.T]
    return np.linalg.qr(np.array(unit).T)[0].T


def components(spark, matrix: np.ndarray, roots: list[tuple[int, int]]) -> np.ndarray:
    """The components of all ``roots``, one a row, each found in a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in batch.column("at").to_pylist():
                found = null_space(matrix, *roots[at])
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([found.ravel().tolist()], pa.list_(pa.float64()))],
                                                 names=["at", "found"])

    if not roots:
        return np.empty((0, len(matrix)))
    ship_code()
    rows = spark.range(len(roots)).withColumnRenamed("id", "at").repartition(len(roots)) \
        .mapInArrow(run, "at long, found array<double>").collect()
    return np.concatenate([np.reshape(r["found"], (-1, len(matrix))) for r in sorted(rows)])


def whiten(vectors: DataFrame, count: int = 32) -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error`` for every
    row of ``vectors`` (``vec_id``, ``vector array<bigint>``).

    ``whitened`` holds the vector's first ``count`` components, by falling
    variance: its distance from the mean of all vectors along the component, in
    standard deviations.  ``explained`` is each component's share of the whole
    variance.  ``n`` is the number of vectors, ``deviation`` the exact sum of
    ``(n * x - sum of x)^2`` over the dimensions, and ``identity_error`` the
    largest difference between the covariance of the components and the
    identity matrix.

    Components without variance are left out, so vectors that are all equal have
    none.  Vectors that are not :func:`usable`, or not of the commonest length
    (of equally common ones the longest), are left out too.  Repeated rows count
    and are returned each; other columns are ignored; an empty table gives an
    empty table.
    """
    spark = vectors.sparkSession
    vectors = vectors.where(usable(F.col("vector"))).select("vec_id", F.col("vector").cast("array<bigint>").alias("vector"))
    commonest = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = commonest["size"] if commonest else 1
    vectors = vectors.where(F.size("vector") == size)
    n, sums, matrix = scatter(vectors, size)
    trace = int(np.trace(matrix))
    roots = largest_roots(characteristic_polynomial(spark, matrix), count) if trace else []
    variances = [Fraction(root, n * n << ROOT_BITS) for root, times in roots for _ in range(times)][:count]
    scaled = components(spark, matrix, roots)[:count] / np.sqrt([[float(v)] for v in variances]).reshape(-1, 1)
    exact = np.array([[Fraction(x) for x in row] for row in scaled], object).reshape(-1, size)
    unlike = exact.dot(matrix).dot(exact.T) / (n * n or 1) - np.eye(len(scaled), dtype=int)
    error = float(max(map(abs, unlike.flat), default=0))
    # Distances from a whole number near the mean stay small.
    near = [s // n for s in sums] if n else sums
    rest = [s - n * m for s, m in zip(sums, near)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("vector").flatten().to_numpy().reshape(-1, size) - np.array(near)
            widest = n * (int(np.abs(x).max(initial=0)) + 1)
            kind = np.int64 if widest ** 2 * size < 1 << 63 else object
            x = x.astype(kind) * n - np.array(rest, kind)
            whitened = (x / n).astype(float) @ scaled.T
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), pa.array(map(Decimal, (x * x).sum(1).tolist()), pa.decimal128(38, 0)),
                pa.array(list(whitened), pa.list_(pa.float64()))], names=["vec_id", "deviation", "whitened"])

    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    return vectors.mapInArrow(run, schema).select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(float(v * n * n / trace)) for v in variances]).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"))


def whitened_embeddings(spark, tables: str) -> DataFrame:
    """Every embedding's first 32 whitened components, one a row.  Entries are
    cut to :data:`STEPS` steps a unit first.  ``deviation`` is null where it
    exceeds a bigint."""
    step = lambda c: F.floor(F.lit(float(STEPS)) * c.cast("double")) + OFFSET
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").where(usable(F.col("embedding"))) \
        .select("vec_id", F.transform("embedding", step).alias("vector"))
    return whiten(vectors).select(
        "vec_id", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "c")) \
        .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")
