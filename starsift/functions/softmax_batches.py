"""Executor-side computation of the softmax classifier's loss and gradient for one block of feature vectors.

The parameter matrix has one row per label and one column per term, plus a final intercept column.
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A block is one row of packed arrays: label and entry count per review, then column index and value per sparse entry.
BLOCK_DTYPES = {
    "labels": np.int32,
    "lengths": np.int32,
    "columns": np.int32,
    "values": np.float32,
}


def pack_block(
    labels: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    num_terms: int,
) -> dict:
    """Serialise sparse entries sorted by row into a block, appending an intercept feature of 1 to each review."""
    lengths = np.bincount(rows, minlength=len(labels))
    row_ends = np.cumsum(lengths)
    arrays = (
        labels,
        lengths + 1,
        np.insert(columns, row_ends, num_terms),
        np.insert(values, row_ends, 1.0),
    )
    return {
        name: [array.astype(dtype).tobytes()]
        for (name, dtype), array in zip(BLOCK_DTYPES.items(), arrays)
    }


def _unpack_block(block) -> tuple[np.ndarray, ...]:
    labels, lengths, columns, values = (
        np.frombuffer(data, dtype) for data, dtype in zip(block, BLOCK_DTYPES.values())
    )
    return labels, lengths, columns.astype(np.intp), values.astype(np.float64)


def moments(block, class_weights: np.ndarray, width: int) -> np.ndarray:
    """Return the class-weighted sum and sum of squares of each feature."""
    labels, lengths, columns, values = _unpack_block(block)
    weighted = np.repeat(class_weights[labels], lengths) * values
    return np.stack(
        [
            np.bincount(columns, weighted, width),
            np.bincount(columns, weighted * values, width),
        ]
    )


def gradient_and_loss(
    block, class_weights: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    """Return the flattened gradient of the weighted cross-entropy loss, with the loss appended.

    Softmax is shift-invariant, so logits are relative to the first label, whose gradient is derived from the others.
    """
    labels, lengths, columns, values = _unpack_block(block)
    rows = np.arange(len(labels))
    row_starts = np.cumsum(lengths) - lengths
    sample_weights = class_weights[labels]

    logits = np.zeros((len(parameters), len(labels)))
    logits[1:] = [
        np.add.reduceat(row.take(columns) * values, row_starts)
        for row in parameters[1:] - parameters[0]
    ]
    logits -= logits.max(axis=0)
    exp_logits = np.exp(logits)
    exp_sums = exp_logits.sum(axis=0)
    loss = np.sum(sample_weights * (np.log(exp_sums) - logits[labels, rows]))

    errors = exp_logits / exp_sums
    errors[labels, rows] -= 1
    gradient = np.empty_like(parameters)
    gradient[1:] = [
        np.bincount(
            columns,
            np.repeat(row * sample_weights, lengths) * values,
            parameters.shape[1],
        )
        for row in errors[1:]
    ]
    gradient[0] = -gradient[1:].sum(axis=0)
    return np.append(gradient, loss)
