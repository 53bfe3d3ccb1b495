"""Implicit-feedback alternating least squares (ALS) for far more customers than products.

Follows Hu, Koren and Volinsky (2008), with regularization scaled by each customer's and product's
purchase count. The input, *baskets*, has one row per ``customer_id`` with the zero-based indices of
the products ``owned`` and of those bought ``later``.

Customer factors depend only on the basket and the product factors, so they are computed within each
partition and never stored or shuffled. Only per-product sums are shuffled. The model consists of
the product factors (256 bytes per product), which are broadcast.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANK = 32
CONFIDENCE = 10.0
REG_PARAM = 0.6
NUM_ITERATIONS = 8

_PURCHASES_PER_CHUNK = 1 << 20
_CELLS_PER_CHUNK = 1 << 18
_PRODUCTS_PER_BLOCK = 128
# With a 1 appended, a vector's outer product holds its second moments, first moments and a count.
_TRIU_INDICES = np.triu_indices(RANK + 1)

_MOMENTS_SCHEMA = {"block": "long", "places": "binary", "moments": "binary"}
_FACTORS_SCHEMA = {"block": "long", "vectors": "binary"}
_RECOMMENDATIONS_SCHEMA = {
    "position": "int",
    "item": "int",
    "score": "double",
    "bought_later": "boolean",
}

Batches = Iterator[pa.RecordBatch]


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(map(" ".join, columns.items()))


def _explode_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every element in a list array."""
    lengths = lists.value_lengths().to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy()


def _solve_customer_factors(
    owned: pa.Array, product_factors: np.ndarray, gram_diag: np.ndarray
) -> np.ndarray:
    """Solve for the customer factors of each basket.

    ``product_factors.T @ product_factors`` must be diagonal, with entries ``gram_diag``. Baskets of
    equal length are solved together. Those shorter than ``RANK`` need only one equation per purchase.
    """
    items = owned.flatten().to_numpy()
    lengths = owned.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    customer_factors = np.empty((len(owned), RANK))
    for length in np.unique(lengths).tolist():
        matching_rows = np.flatnonzero(lengths == length)
        chunk_size = _CELLS_PER_CHUNK // (length * RANK) + 1
        scale = (gram_diag + REG_PARAM * length) ** -0.5
        ridge = np.eye(min(length, RANK)) / CONFIDENCE
        for rows in np.split(
            matching_rows, range(chunk_size, len(matching_rows), chunk_size)
        ):
            scaled = (
                product_factors[items[offsets[rows, None] + np.arange(length)]] * scale
            )
            scaled_t = scaled.transpose(0, 2, 1)
            ones = np.ones((len(rows), length, 1))
            if length < RANK:
                solution = scaled_t @ np.linalg.solve(scaled @ scaled_t + ridge, ones)
            else:
                solution = np.linalg.solve(scaled_t @ scaled + ridge, scaled_t @ ones)
            customer_factors[rows] = solution[:, :, 0] * (scale * (1 + 1 / CONFIDENCE))
    return customer_factors


def _rebatch_baskets(batches: Batches) -> Iterator[pa.Array]:
    buffer, purchase_count = [], 0
    for batch in batches:
        buffer.append(batch["owned"])
        purchase_count += len(buffer[-1].flatten())
        if purchase_count >= _PURCHASES_PER_CHUNK:
            yield pa.concat_arrays(buffer)
            buffer, purchase_count = [], 0
    if purchase_count:
        yield pa.concat_arrays(buffer)


def _compute_moments(vectors: np.ndarray) -> bytes:
    return (vectors.T @ vectors)[_TRIU_INDICES].astype("f4").tobytes()


def _sum_buyer_moments(model: Broadcast, batches: Batches) -> Batches:
    """Yield each block's partial moments: per product over its buyers, then over all customers."""
    block_bounds = np.arange(
        0, len(model.value[0]) + _PRODUCTS_PER_BLOCK, _PRODUCTS_PER_BLOCK
    )
    for owned in _rebatch_baskets(batches):
        augmented = np.column_stack(
            [_solve_customer_factors(owned, *model.value), np.ones(len(owned))]
        )
        total_moments, (rows, items) = _compute_moments(augmented), _explode_lists(
            owned
        )
        unique_items, counts = np.unique(items, return_counts=True)
        buyers_by_item = np.split(
            rows[np.argsort(items, kind="stable")], np.cumsum(counts)[:-1]
        )
        for block, (start, stop) in enumerate(
            pairwise(np.searchsorted(unique_items, block_bounds))
        ):
            offsets = (
                np.append(unique_items[start:stop] - block_bounds[block], -1)
                .astype("i4")
                .tobytes()
            )
            buyer_moments = b"".join(
                _compute_moments(augmented[buyers])
                for buyers in buyers_by_item[start:stop]
            )
            yield pa.record_batch(
                [[block], [offsets], [buyer_moments + total_moments]],
                list(_MOMENTS_SCHEMA),
            )


def _solve_product_factors(batches: Batches) -> Batches:
    moments_by_block = defaultdict(
        lambda: np.zeros((_PRODUCTS_PER_BLOCK + 1, len(_TRIU_INDICES[0])))
    )
    for batch in batches:
        for block, offsets, partial_sums in zip(*batch.columns):
            rows = np.frombuffer(offsets.as_buffer(), "i4")
            moments = np.frombuffer(partial_sums.as_buffer(), "f4")
            moments_by_block[block.as_py()][rows] += moments.reshape(len(rows), -1)
    for block, moments in moments_by_block.items():
        grams = np.empty((len(moments), RANK + 1, RANK + 1))
        grams[:, _TRIU_INDICES[0], _TRIU_INDICES[1]] = grams[
            :, _TRIU_INDICES[1], _TRIU_INDICES[0]
        ] = moments
        buyer_grams, total_gram = grams[:-1], grams[-1]
        penalty = REG_PARAM * np.maximum(buyer_grams[:, RANK:, RANK:], 1) * np.eye(RANK)
        lhs = (total_gram + CONFIDENCE * buyer_grams)[:, :RANK, :RANK] + penalty
        product_factors = np.linalg.solve(
            lhs, (1 + CONFIDENCE) * buyer_grams[:, :RANK, RANK:]
        )
        yield pa.record_batch(
            [[block], [product_factors.tobytes()]], list(_FACTORS_SCHEMA)
        )


def _broadcast_factors(baskets: DataFrame, product_factors: np.ndarray) -> Broadcast:
    """Broadcast the factors rotated onto their principal axes, with the Gram matrix eigenvalues.

    The rotation does not change any score.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(product_factors.T @ product_factors)
    return baskets.sparkSession.sparkContext.broadcast(
        (product_factors @ eigenvectors, eigenvalues)
    )


def run_als_iteration(baskets: DataFrame, product_factors: np.ndarray) -> np.ndarray:
    """Run one ALS iteration: solve for customer factors, then return updated product factors."""
    model = _broadcast_factors(baskets, product_factors)
    moments = baskets.select("owned").mapInArrow(
        partial(_sum_buyer_moments, model), _schema(_MOMENTS_SCHEMA)
    )
    blocks = (
        moments.repartition("block")
        .mapInArrow(_solve_product_factors, _schema(_FACTORS_SCHEMA))
        .collect()
    )
    model.destroy()
    updated_factors = np.frombuffer(b"".join(factors for _, factors in sorted(blocks)))
    return updated_factors.reshape(-1, RANK)[: len(product_factors)]


def factorize(baskets: DataFrame, product_count: int) -> np.ndarray:
    """Fit a factor vector for each product on all ``baskets``, which should be materialized."""
    product_factors = np.random.default_rng(0).standard_normal((product_count, RANK))
    product_factors /= np.linalg.norm(product_factors, axis=1, keepdims=True)
    for _ in range(NUM_ITERATIONS if product_count else 0):
        product_factors = run_als_iteration(baskets, product_factors)
    return product_factors


def _select_top_products(model: Broadcast, count: int, batches: Batches) -> Batches:
    for batch in batches:
        product_factors_t = model.value[0].T.astype("f4")
        customer_factors = _solve_customer_factors(batch["owned"], *model.value).astype(
            "f4"
        )
        top_items, top_scores = np.zeros((len(batch), count), "i4"), np.zeros(
            (len(batch), count)
        )
        chunk_size = _CELLS_PER_CHUNK // product_factors_t.shape[1] + 1
        for start in range(0, len(batch), chunk_size):
            chunk = slice(start, start + chunk_size)
            scores = customer_factors[chunk] @ product_factors_t
            scores[_explode_lists(batch["owned"][chunk])] = -np.inf
            for position in range(count):
                max_idx = np.arange(len(scores)), scores.argmax(axis=1)
                top_items[chunk, position], top_scores[chunk, position] = (
                    max_idx[1],
                    scores[max_idx],
                )
                scores[max_idx] = -np.inf
        buyer_rows, later_items = _explode_lists(batch["later"])
        purchase_idx, position = np.nonzero(
            top_items[buyer_rows] == later_items[:, None]
        )
        bought_later = np.zeros(top_items.shape, bool)
        bought_later[buyer_rows[purchase_idx], position] = True
        row, position = np.nonzero(top_scores > -np.inf)
        columns = [
            (position + 1).astype("i4"),
            *(arr[row, position] for arr in (top_items, top_scores, bought_later)),
        ]
        yield pa.record_batch(
            [batch["customer_id"].take(row), *columns],
            ["customer_id", *_RECOMMENDATIONS_SCHEMA],
        )


def recommend_unowned_products(
    baskets: DataFrame, product_factors: np.ndarray, count: int
) -> DataFrame:
    """Score all products for each customer and return the top ``count`` they do not already own.

    The output columns are ``customer_id``, ``position``, ``item``, ``score`` and ``bought_later``.
    Ties are broken by the lower product index.
    """
    columns = {
        "customer_id": baskets.schema["customer_id"].dataType.simpleString(),
        **_RECOMMENDATIONS_SCHEMA,
    }
    select_top = partial(
        _select_top_products, _broadcast_factors(baskets, product_factors), count
    )
    return baskets.mapInArrow(select_top, _schema(columns))
