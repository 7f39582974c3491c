"""Whitening of embeddings: uncorrelated components of variance one.

Spark counts the distinct vectors, sums them and adds up their covariance; one
matrix as large as a vector squared reaches the driver.  It is taken apart by spectral divide and
conquer.  The polar factor of the covariance, shifted by a value within its
spectrum, has eigenvalue 1 above the shift and -1 below, and so yields projectors on
two invariant subspaces.  Each is split in turn until single components are left.
The polar factor comes from dynamically weighted Halley iterations, which need
only QR decompositions.  The components are then sent to all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.staging import staged
from salesmart.llm.vectors import usable

EPS = float(np.finfo(float).eps)
LARGEST = 2**63 - 1
FIELDS = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley iterations."""
    size = len(a)
    x = a / np.linalg.norm(a, 2)
    # A bound below the smallest singular value; being too low costs an iteration, no accuracy.
    low = max(1 / (np.linalg.cond(x, 1) * math.sqrt(size)), EPS)
    for _ in range(30):
        square = low * low
        d = (4 * (1 - square) / square**2) ** (1 / 3)
        root = math.sqrt(1 + d)
        weight = root + math.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([math.sqrt(c) * x, np.eye(size)]))
        after = b / c * x + (weight - b / c) / math.sqrt(c) * (q[:size] @ q[size:].T)
        after = (after + after.T) / 2
        moved = np.linalg.norm(after - x)
        x, low = after, min(1.0, low * (weight + b * square) / (1 + c * square))
        if moved < (8 * EPS) ** (1 / 3) and 1 - low < 8 * EPS:
            break
    return x


def _split(a: np.ndarray, shift: float) -> tuple[np.ndarray, int, float] | None:
    """A basis whose first columns span the components above ``shift``, how many these are, and the error left.

    None if all components lie on one side.
    """
    size = len(a)
    projector = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
    above = round(float(np.trace(projector)))
    if not 0 < above < size:
        return None
    basis = np.random.default_rng(size).standard_normal((size, above))
    for _ in range(2):
        basis, _ = np.linalg.qr(projector @ basis)
    basis = np.linalg.qr(np.hstack([basis, np.eye(size)]))[0]
    return basis, above, float(np.linalg.norm(basis[:, :above].T @ a @ basis[:, above:]))


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and unit eigenvectors as columns."""
    scale = np.linalg.norm(covariance)

    def divide(a: np.ndarray) -> np.ndarray:
        size, mean = len(a), float(np.trace(a)) / len(a)
        spread = float(np.linalg.norm(a - mean * np.eye(size))) / math.sqrt(size)
        if size == 1 or spread <= EPS * scale:
            return np.eye(size)  # any basis will do for equal eigenvalues
        # The median splits most evenly, and the mean always splits.  A shift that hits an eigenvalue
        # leaves an error, and others near by are tried.
        middle, best = float(np.median(np.diag(a))), None
        for shift in [middle, mean, *(at + spread * by for by in (0.03, -0.03, 0.1, -0.1, 0.3, -0.3) for at in (middle, mean))]:
            found = _split(a, shift)
            if found and (best is None or found[2] < best[2]):
                best = found
            if best and best[2] <= size * EPS * scale:
                break
        if best is None:
            return np.eye(size)
        basis, above, _ = best
        inner = basis.T @ a @ basis
        inner = (inner + inner.T) / 2
        return np.hstack([basis[:, :above] @ divide(inner[:above, :above]), basis[:, above:] @ divide(inner[above:, above:])])

    vectors = divide(covariance) if scale > 0 else np.eye(len(covariance))
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """How vectors of one length are whitened: exact sums of the ``n`` fitted ones, and the leading components."""

    n: int
    sums: tuple[int, ...]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float | None = None

    def offsets(self, parts: np.ndarray) -> np.ndarray:
        """``n`` times each vector minus the sums, exactly."""
        widest = self.n * int(max(abs(int(parts.max())), abs(int(parts.min())))) + max(map(abs, self.sums))
        kind = np.int64 if len(self.sums) * widest**2 <= LARGEST else object
        return parts.astype(kind) * self.n - np.array(self.sums, kind)

    def centred(self, parts: np.ndarray) -> np.ndarray:
        return (self.offsets(parts) / self.n).astype(float)

    def apply(self, parts: np.ndarray) -> np.ndarray:
        """Whitened components, NaN for those without variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return self.centred(parts) @ self.vectors / np.where(self.values > 0, np.sqrt(np.abs(self.values)), np.nan)


def _added_up(rows: DataFrame, size: int, matrix_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors ``parts`` of ``size x size`` matrices, of which ``matrix_of`` adds up a batch."""

    def in_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                total += matrix_of(np.stack(batch["parts"]))
        yield pd.DataFrame({"at": np.arange(size), "line": list(total)})

    lines = rows.select("parts").mapInPandas(in_task, "at int, line array<double>")
    cells = lines.select("at", F.posexplode("line").alias("place", "value")).groupBy("at", "place").agg(F.sum("value").alias("value"))
    found, total = cells.toPandas(), np.zeros((size, size))
    total[found["at"], found["place"]] = found["value"]
    return total


def _fit(fitted: DataFrame, length: int, components: int) -> Whitening:
    """Fit distinct vectors ``parts`` of one length."""
    wide = fitted.select(F.posexplode("parts").alias("at", "value")).groupBy("at")
    found = wide.agg(F.count("*"), F.sum(F.col("value").cast("decimal(38,0)"))).orderBy("at").collect()
    n, sums = found[0][1], tuple(int(row[2]) for row in found)
    centre = Whitening(n, sums, np.empty(0), np.empty((length, 0)), 0.0)

    def products(parts: np.ndarray) -> np.ndarray:
        centred = centre.centred(parts)
        return centred.T @ centred

    covariance = _added_up(fitted, length, products) / n
    values, vectors = principal_components((covariance + covariance.T) / 2)
    values = np.where(values > length * EPS * values[0], values, 0.0)
    used = min(components, length)
    model = Whitening(n, sums, values[:used], vectors[:, :used], float(np.trace(covariance)))
    real = int((model.values > 0).sum())
    if not real:
        return model

    def whitened_products(parts: np.ndarray) -> np.ndarray:
        whitened = model.apply(parts)[:, :real]
        return whitened.T @ whitened

    error = float(np.abs(_added_up(fitted, real, whitened_products) / n - np.eye(real)).max())
    return Whitening(n, sums, model.values, model.vectors, model.trace, error)


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """The leading whitened components of every vector, a row for each.

    ``vectors`` has ``vec_id`` and ``embedding``; a component c counts as the whole
    number floor(scale * c).  The fit takes each distinct vector once, so copies
    carry no weight.  Returns ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (fitted vectors), ``deviation`` (the sum of squares of n times
    the vector minus the sums of all, null beyond 64 bits), ``whitened``,
    ``explained`` (share of the whole variance) and ``identity_error`` (how far the
    components' covariance is from the identity at most).

    Vectors that are null, empty, or hold null or non-finite components are left
    out.  Vectors of different lengths are whitened apart.  ``whitened`` is null for a component
    without variance, and ``explained`` too where nothing varies.  Repeated rows
    and null ids are returned like any others.
    """
    parts: Column = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", parts.alias("parts"))
    fitted = staged(rows.select("parts", F.size("parts").alias("length")).distinct(), "distinct-vectors")
    lengths = [row[0] for row in fitted.select("length").distinct().orderBy("length").collect()]
    models = {length: _fit(fitted.where(F.col("length") == length), length, components) for length in lengths}

    @F.pandas_udf(f"array<struct<{FIELDS.replace(' ', ': ').replace(',:', ',')}>>")
    def whitened(parts: pd.Series) -> pd.Series:
        found = pd.Series([None] * len(parts), dtype=object)
        sizes = parts.map(len).to_numpy()
        for length in np.unique(sizes):
            model, at = models[int(length)], np.flatnonzero(sizes == length)
            block = np.stack(parts.iloc[at])
            deviations = (model.offsets(block) ** 2).sum(axis=1)
            for row, deviation, values in zip(at, deviations, model.apply(block)):
                found.iat[row] = [
                    {
                        "component": number + 1,
                        "n": model.n,
                        "deviation": int(deviation) if deviation <= LARGEST else None,
                        "whitened": None if math.isnan(value) else float(value),
                        "explained": float(model.values[number]) / model.trace if model.trace > 0 else None,
                        "identity_error": model.identity_error,
                    }
                    for number, value in enumerate(values)
                ]
        return found

    return rows.select("vec_id", F.inline(whitened("parts")))
