"""PCA whitening of embeddings, which keeps a few high-variance directions from dominating distances.

Centred vectors are packed into the blocks of an MLlib ``BlockMatrix`` without a shuffle. Multiplying its
transpose by itself gives the scatter matrix, which is only d x d for d-dimensional vectors and is decomposed
on the driver. A second block multiplication, by the whitening matrix, projects all rows.

Inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. Rows are dropped if the id is null
or the vector is null, empty or contains a null or non-finite value. If vector lengths differ, only the most
common length is used, with ties going to the larger one. Duplicate rows are preserved both when fitting and
in the output. An empty input yields no components and an empty result.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructType

from creditloom.llm.arrays import get_list_lengths, make_list_array
from creditloom.llm.vector_tiles import filter_finite_vectors
from creditloom.llm.workspace import prepare_python_tasks
from creditloom.sources.filesystem import read_text, write_json
from creditloom.sources.scratch import checkpoint
from creditloom.sources.versions import resolve_current_version, new_version

DEFAULT_BLOCK_BYTES = 8 * 2**20

_MODEL_FILE = "whitening.json"

# Each block row ends with the high and low 32 bits of its id and a validity flag (1 for data, 0 for padding).
# These columns pass through the projection unchanged, so no join is needed to recover the ids.
_NUM_TAG_COLUMNS = 3

_BLOCK_SCHEMA = StructType().add("number", IntegerType()).add("block", MatrixUDT())
_DENSE_MATRIX_TYPE = 1


class Moments(NamedTuple):
    """The count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


def compute_moments(
    embeddings: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES
) -> Moments:
    """Compute the count, mean and covariance. Vectors are centred first, so a large mean causes no precision loss."""
    prepare_python_tasks(embeddings.sparkSession)
    count, mean = _compute_count_and_mean(
        filter_finite_vectors(embeddings).where("size(embedding) > 0")
    )
    if not count:
        return Moments(0, mean, np.zeros((0, 0)))
    products = _RowBlocks(embeddings, mean, count, block_bytes).scatter() / count
    # The products with the column of ones give the residual mean caused by rounding error.
    residual = products[:-_NUM_TAG_COLUMNS, -1]
    return Moments(
        count,
        mean + residual,
        products[:-_NUM_TAG_COLUMNS, :-_NUM_TAG_COLUMNS] - np.outer(residual, residual),
    )


@dataclass(frozen=True, eq=False)
class Whitening:
    """A whitening model holding the leading principal components of ``count`` vectors.

    Attributes:
        axes: Unit eigenvectors of the covariance as columns, signed so that the largest-magnitude entry is positive.
        variances: The corresponding eigenvalues in descending order. The order of ties is determined by LAPACK.
        total_variance: The trace of the covariance.
    """

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        max_components: int | None = None,
        block_bytes: int = DEFAULT_BLOCK_BYTES,
    ) -> "Whitening":
        """Fit up to ``max_components`` components. Zero-variance directions cannot be whitened and are dropped."""
        if max_components is not None and max_components < 1:
            raise ValueError(
                f"At least one component must be asked for, got {max_components}"
            )
        count, mean, covariance = compute_moments(embeddings, block_bytes)
        variances, axes = np.linalg.eigh(covariance)
        precision = len(mean) * np.finfo(float).eps
        noise_floor = (
            1e3 * precision * variances.max(initial=0)
            + (precision * np.linalg.norm(mean)) ** 2
        )
        selected = np.flatnonzero(variances > noise_floor)[::-1][:max_components]
        signs = [np.sign(max(axis, key=abs)) for axis in axes.T[selected]]
        return cls(
            count,
            mean,
            axes[:, selected] * signs,
            variances[selected],
            float(np.trace(covariance)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load the latest model under ``path``, or the specific version it points to, exactly as saved."""
        saved = json.loads(
            read_text(spark, f"{resolve_current_version(spark, path)}/{_MODEL_FILE}")
        )
        mean, axes, variances = (
            np.array(saved[name], float) for name in ("mean", "axes", "variances")
        )
        return cls(
            saved["count"],
            mean,
            axes.reshape(len(mean), len(variances)),
            variances,
            saved["total_variance"],
        )

    def save(self, spark: SparkSession, path: str) -> str:
        """Save a new version and return its directory, so later vectors and queries can use the same projection."""
        fields = {
            name: np.asarray(value).tolist() for name, value in vars(self).items()
        }
        with new_version(spark, path) as version_dir:
            write_json(spark, f"{version_dir}/{_MODEL_FILE}", fields)
        return version_dir

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(
        self, embeddings: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES
    ) -> DataFrame:
        """Return ``vec_id`` and the whitened ``embedding`` for any vectors of the fitted length."""
        prepare_python_tasks(embeddings.sparkSession)
        if not len(self.variances):
            return (
                filter_finite_vectors(embeddings)
                .limit(0)
                .withColumn("embedding", F.col("embedding").cast("array<double>"))
            )
        return _RowBlocks(embeddings, self.mean, self.count, block_bytes).times(
            self.axes / np.sqrt(self.variances)
        )


class _RowBlocks:
    """Centred, id-tagged vectors packed into numbered blocks of equal height. Duplicate vectors cause no skew.

    MLlib partitions a multiplication by a grid over the result, so a tall-and-skinny matrix gets little parallelism.
    The blocks are therefore spread over ``_lanes`` block columns (lanes), the square root of the partition count.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        mean: np.ndarray,
        expected_rows: int,
        block_bytes: int,
    ) -> None:
        vectors = filter_finite_vectors(embeddings).where(
            F.size("embedding") == len(mean)
        )
        num_partitions = max(1, vectors.rdd.getNumPartitions())
        self._spark = embeddings.sparkSession
        self._width = len(mean) + _NUM_TAG_COLUMNS
        self._lanes = math.ceil(math.sqrt(num_partitions))
        self._height = height = max(
            1,
            min(
                block_bytes // (8 * self._width),
                math.ceil(expected_rows / num_partitions),
            ),
        )

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for i, rows in enumerate(
                _iter_padded_blocks(
                    (_centre_and_tag_vectors(batch, mean) for batch in batches), height
                )
            ):
                shape = {
                    "numRows": height,
                    "numCols": rows.shape[1],
                    "isTransposed": True,
                }
                block = {"type": _DENSE_MATRIX_TYPE, "values": rows.ravel(), **shape}
                block_id = i * num_partitions + TaskContext.get().partitionId()
                yield pa.record_batch(
                    [[block_id], [block]], schema=to_arrow_schema(_BLOCK_SCHEMA)
                )

        self._blocks = checkpoint(vectors.mapInArrow(pack_blocks, _BLOCK_SCHEMA))
        self._count = self._blocks.agg(F.zeroifnull(F.max("number"))).first()[0] + 1

    def scatter(self) -> np.ndarray:
        """Compute ``X.T @ X``. Each lane is summed in ``_lanes`` splits, so no single task aggregates all its blocks."""
        left = self._matrix(
            "number",
            f"number div {self._lanes} % {self._lanes}",
            self._count,
            self._lanes,
        )
        right = self._matrix("number", "0", self._count, 1)
        # Only the Java API can split the inner dimension. Without that, one task would receive all blocks of a lane.
        product = _from_java_matrix(
            _to_java_matrix(left.transpose()).multiply(
                _to_java_matrix(right), self._lanes
            )
        )
        return product.blocks.map(lambda block: block[1].toArray()).treeReduce(np.add)

    def times(self, projection: np.ndarray) -> DataFrame:
        """Multiply every vector by ``projection``, using a block-diagonal matrix with one copy of it per lane."""
        augmented = np.pad(projection, (0, _NUM_TAG_COLUMNS))
        augmented[-_NUM_TAG_COLUMNS:, -_NUM_TAG_COLUMNS:] = np.eye(_NUM_TAG_COLUMNS)
        block, (num_rows, num_cols) = (
            DenseMatrix(*augmented.shape, augmented.ravel(order="F")),
            augmented.shape,
        )
        diagonal = self._spark.sparkContext.range(
            self._lanes, numSlices=self._lanes
        ).map(lambda i: ((i, i), block))
        right = BlockMatrix(
            diagonal, num_rows, num_cols, num_rows * self._lanes, num_cols * self._lanes
        )

        num_row_blocks = math.ceil(self._count / self._lanes)
        left = self._matrix(
            f"number div {self._lanes}",
            f"number % {self._lanes}",
            num_row_blocks,
            self._lanes,
        )
        product = callMLlibFunc(
            "getMatrixBlocks", _to_java_matrix(left.multiply(right))
        ).toDF("place", "block")
        blocks = product.select(F.unwrap_udt("block").alias("block"))
        return blocks.mapInArrow(
            _decode_tagged_blocks, "vec_id long, embedding array<double>"
        )

    def _matrix(
        self, row_expr: str, col_expr: str, num_row_blocks: int, num_col_blocks: int
    ) -> BlockMatrix:
        """Build a ``BlockMatrix`` with the given block indices. Passing a DataFrame avoids pickling every element."""
        indexed_blocks = self._blocks.selectExpr(
            f"struct(bigint({row_expr}), bigint({col_expr}))", "block"
        )
        dimensions = (
            self._height,
            self._width,
            self._height * num_row_blocks,
            self._width * num_col_blocks,
        )
        return _from_java_matrix(
            callMLlibFunc("createBlockMatrix", indexed_blocks, *dimensions)
        )


def _to_java_matrix(matrix: BlockMatrix):
    return matrix._java_matrix_wrapper._java_model


def _from_java_matrix(matrix) -> BlockMatrix:
    return BlockMatrix(matrix, matrix.rowsPerBlock(), matrix.colsPerBlock())


def _compute_count_and_mean(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Return the count and mean of the vectors with the most common length."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = get_list_lengths(batch["embedding"])
            for length in np.unique(lengths).tolist():
                rows = _to_numpy_matrix(
                    batch["embedding"].filter(lengths == length), length
                )
                columns = [
                    np.full(length, length),
                    np.arange(length),
                    np.full(length, len(rows)),
                    rows.sum(axis=0),
                ]
                yield pa.record_batch(columns, ["length", "position", "rows", "total"])

    partial_sums = vectors.mapInArrow(
        compute_partial_sums, "length long, position long, rows long, total double"
    )
    sums = partial_sums.groupBy("length", "position").agg(
        F.sum("rows").alias("rows"), F.sum("total").alias("total")
    )
    ordered_totals = F.sort_array(F.collect_list(F.struct("position", "total")))[
        "total"
    ].alias("totals")
    most_common = (
        sums.groupBy("length", "rows")
        .agg(ordered_totals)
        .orderBy(F.desc("rows"), F.desc("length"))
        .first()
    )
    return (
        (most_common.rows, np.array(most_common.totals) / most_common.rows)
        if most_common
        else (0, np.zeros(0))
    )


def _to_numpy_matrix(vectors: pa.ListArray, length: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), length)


def _centre_and_tag_vectors(batch: pa.RecordBatch, mean: np.ndarray) -> np.ndarray:
    ids = batch["vec_id"].to_numpy()
    return np.column_stack(
        [
            _to_numpy_matrix(batch["embedding"], len(mean)) - mean,
            *divmod(ids, 2**32),
            np.ones(len(ids)),
        ]
    )


def _decode_tagged_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch["block"]):
        shape = (block["numRows"].as_py(), block["numCols"].as_py())
        order = "FC"[block["isTransposed"].as_py()]
        rows = block["values"].values.to_numpy().reshape(shape, order=order)
        vectors, tags = np.hsplit(rows[rows[:, -1] == 1], [-_NUM_TAG_COLUMNS])
        id_high, id_low, _ = tags.astype(np.int64).T
        embeddings = make_list_array(
            vectors.ravel(), np.full(len(vectors), vectors.shape[1])
        )
        yield pa.record_batch(
            {"vec_id": id_high << 32 | id_low, "embedding": embeddings}
        )


def _iter_padded_blocks(
    matrices: Iterator[np.ndarray], height: int
) -> Iterator[np.ndarray]:
    """Rechunk the matrices into blocks of ``height`` rows, zero-padding the last block."""
    pending = []
    for matrix in matrices:
        pending.append(matrix)
        if (num_rows := sum(map(len, pending))) >= height:
            *full_blocks, remainder = np.split(
                np.concatenate(pending), range(height, num_rows + 1, height)
            )
            yield from full_blocks
            pending = [remainder]
    if num_rows := sum(map(len, pending)):
        yield np.pad(np.concatenate(pending), ((0, height - num_rows), (0, 0)))
