"""Per-task neural network training: mini-batch Adam over a shard of bounded size."""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise, product, repeat
from typing import NamedTuple

import numpy as np

# Adam's decay rates and epsilon (Kingma and Ba 2015).
BETA1, BETA2, EPSILON = 0.9, 0.999, 1e-8
PREDICT_BLOCK_ROWS = 96
# Minimum weights in a layer for it to be worth skipping units that are inactive for the whole batch.
WIDE_LAYER = 1 << 14
# Minimum batch size at which the faster matmul outweighs the cost of transposing the weights.
TALL_BATCH = 64
CACHE_LINE_BYTES = 64
# NumPy copies broadcast operands into buffers of this many values. Its default is tuned for arrays larger than a batch.
UFUNC_BUFFER_SIZE = 1024

Layers = Sequence[tuple[np.ndarray, np.ndarray | None]]


class NetworkGroup(NamedTuple):
    """Networks that differ only in dropout and optimiser settings, trained together to amortise overhead.

    Initialisation, batches and random draws depend only on the seed, so no network affects another. ``dropout`` is
    either a single rate, or one rate per equal-sized block of consecutive networks.
    """

    names: tuple[str, ...]
    rates: tuple[float, ...]
    decays: tuple[float, ...]
    features: tuple[str, ...]
    widths: tuple[int, ...]
    standardize: bool
    dropout: float | tuple[float, ...]
    batch_size: int
    seed: int


class LayerBuffers(NamedTuple):
    """A hidden layer's reusable buffers: activations, their derivatives, and the next layer's transposed weights."""

    values: np.ndarray
    gates: np.ndarray
    onward: np.ndarray | None


def parameter_count(widths: Sequence[int]) -> int:
    """Count the weights and biases of a network. ``widths`` includes the input and output layers."""
    return sum((inputs + 1) * units for inputs, units in pairwise(widths))


def as_layers(flat: np.ndarray, widths: Sequence[int]) -> Layers:
    """Return views of flat parameter vectors as (inputs x units) weights and (1 x units) biases."""
    layers, start = [], 0
    for inputs, units in pairwise(widths):
        block = flat[..., start : start + (inputs + 1) * units].reshape(
            *flat.shape[:-1], inputs + 1, units
        )
        layers.append((block[..., :-1, :], block[..., -1:, :]))
        start += (inputs + 1) * units
    return layers


def initial_state(group: NetworkGroup, seed: Sequence[int]) -> np.ndarray:
    """Return a (3 x networks x parameters) state: parameters uniform in +/-1/sqrt(inputs), and zeroed Adam moments."""
    rng = np.random.default_rng([*seed, 0])
    parameters = [
        rng.uniform(-1, 1, (inputs + 1) * units) / inputs**0.5
        for inputs, units in pairwise(group.widths)
    ]
    state = np.zeros((3, len(group.names), parameter_count(group.widths)), np.float32)
    state[0] = np.concatenate(parameters)
    return state


def train_epoch(
    group: NetworkGroup,
    state: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    step_offset: int,
    seed: Sequence[int],
) -> np.ndarray:
    """Update ``state`` with one shuffled epoch. Return each network's sum of squared errors, with dropout enabled."""
    return train_epoch_on_shards(group, state[:, None], [(x, y)], step_offset, [seed])[
        0
    ]


def train_epoch_on_shards(
    group: NetworkGroup,
    state: np.ndarray,
    shards: Sequence[tuple],
    step_offset: int,
    seeds: Sequence[Sequence[int]],
) -> np.ndarray:
    """Run ``train_epoch`` on each shard's x and y, with a state of shape (3 x shards x networks x parameters).

    Steps for which every shard has a full batch are vectorised across shards. No shard affects another.
    """
    rngs = [np.random.default_rng(seed) for seed in seeds]
    xs = []
    ys = []
    for rng, (x, y) in zip(rngs, shards):
        permutation = rng.permutation(len(y))
        xs.append(x.take(permutation, axis=0).astype(np.float32, copy=False))
        ys.append(y[permutation, None].astype(np.float32))
    n_common = (
        min(map(len, ys)) // group.batch_size * group.batch_size
        if len(ys) > 1
        else len(ys[0])
    )
    x, y = (np.stack([shard[:n_common] for shard in arrays]) for arrays in (xs, ys))
    sse_per_shard = []
    for i, errors in enumerate(_run_adam_steps(group, state, x, y, step_offset, rngs)):
        if len(ys[i]) > n_common:
            tail_args = (
                xs[i][None, n_common:],
                ys[i][None, n_common:],
                step_offset + n_common // group.batch_size,
                [rngs[i]],
            )
            errors = np.concatenate(
                [errors, _run_adam_steps(group, state[:, i : i + 1], *tail_args)[0]],
                axis=1,
            )
        sse_per_shard.append(np.square(errors, dtype=float).sum(axis=(1, 2)))
    return np.array(sse_per_shard)


def _run_adam_steps(
    group: NetworkGroup,
    state: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    step_offset: int,
    rngs: Sequence,
) -> np.ndarray:
    """Run one Adam step per mini-batch over equal-sized shards. Return the errors by shard, network and row."""
    order = _training_parameter_order(group.widths)
    dropouts = np.ravel(group.dropout)
    group_shape = len(dropouts), len(group.names) // len(dropouts)
    # Zero-pad each network's parameters to a whole number of cache lines.
    padding = -len(order) % (CACHE_LINE_BYTES // state.itemsize)
    workspace = _aligned_empty(
        (5, len(rngs), *group_shape, len(order) + padding), state.dtype
    )
    workspace[..., len(order) :] = 0
    unpadded = workspace[:3].reshape(*state.shape[:-1], -1)[..., : len(order)]
    unpadded[:] = state.take(order, axis=-1)
    parameters, momentum, velocity, gradient, decay_term = workspace
    layers = _as_training_layers(parameters, group.widths)
    gradients = _as_training_layers(gradient, group.widths)
    x = np.concatenate([x, np.ones_like(y)], axis=-1)[:, None, None]
    y = y[:, None, None]
    errors = np.empty((*parameters.shape[:-1], *y.shape[-2:]), np.float32)
    starts = range(0, y.shape[-2], group.batch_size)
    decays = np.float32(group.decays).reshape(*group_shape, 1)
    steps = range(step_offset + 1, step_offset + 1 + len(starts))
    with np.errstate():
        np.setbufsize(UFUNC_BUFFER_SIZE)
        for step, start, epsilon, rates in zip(
            steps,
            starts,
            *_apply_bias_correction(np.reshape(group.rates, group_shape), steps)
        ):
            rows = min(group.batch_size, y.shape[-2] - start)
            if not start or rows < group.batch_size:
                buffers, masks = _allocate_buffers(layers, rows), _dropout_masks(
                    rngs, rows, group.widths[1:-1], dropouts
                )
            batch = np.s_[..., start : start + rows, :]
            errors[batch] = backpropagate(
                layers, gradients, x[batch], y[batch], next(masks), buffers
            )
            gradient += np.multiply(parameters, decays, out=decay_term)
            momentum *= BETA1
            momentum += gradient
            velocity *= BETA2
            velocity += np.square(gradient, out=gradient)
            np.sqrt(velocity, out=gradient)
            gradient += epsilon
            np.divide(momentum, gradient, out=gradient)
            gradient *= rates
            parameters -= gradient
            if step % 64 == 0:
                # Flush tiny values to zero: dead units' weights decay towards subnormals, which are very slow on CPUs.
                workspace[:2] *= np.abs(workspace[:2]) > 1e-12
    state[..., order] = unpadded
    return errors.reshape(*state.shape[1:-1], *y.shape[-2:])


def _aligned_empty(shape: Sequence[int], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialised, cache-line-aligned array so that SIMD loads don't span two cache lines."""
    buffer = np.empty(math.prod(shape) * dtype.itemsize + CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % CACHE_LINE_BYTES)


def _allocate_buffers(layers: Layers, rows: int) -> list[LayerBuffers]:
    """Allocate each hidden layer's buffers for a batch size of ``rows``."""
    buffers = []
    for weights, _ in layers[1:]:
        (*leading_dims, units, next_units), transposed = weights.shape, None
        if rows >= TALL_BATCH and not _is_wide(weights):
            # NumPy only uses BLAS for an inner dimension of at least 2, so pad a single unit with a row of zeros.
            transposed = _aligned_empty(
                (*leading_dims, max(next_units, 2), units), weights.dtype
            )
            transposed[..., next_units:, :] = 0
        buffers.append(
            LayerBuffers(
                *_aligned_empty((2, *leading_dims, rows, units), weights.dtype),
                transposed
            )
        )
    return buffers


def _apply_bias_correction(
    rates: np.ndarray, steps: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return Adam's bias-corrected epsilon and per-network learning rates for each step.

    The moments are stored without their (1 - beta) factors, which are folded into the correction instead.
    """
    rms_scales = np.array([((1 - BETA2) / (1 - BETA2**step)) ** 0.5 for step in steps])
    factors = np.array([(1 - BETA1) / (1 - BETA1**step) for step in steps]) / rms_scales
    return (EPSILON / rms_scales).astype(np.float32), np.multiply.outer(
        factors, rates, dtype=np.float32
    )[..., None]


def _as_training_layers(flat: np.ndarray, widths: Sequence[int]) -> Layers:
    """Like ``as_layers``, for ``_training_parameter_order``. First-layer biases are weights on a final input of 1."""
    layers = [
        (
            flat[..., : parameter_count(widths[:2])].reshape(
                *flat.shape[:-1], -1, widths[1]
            ),
            None,
        )
    ]
    for weights, biases in as_layers(flat, widths)[1:]:
        layers.append(
            (
                weights.reshape(weights.mT.shape).mT if _is_wide(weights) else weights,
                biases,
            )
        )
    return layers


def _training_parameter_order(widths: Sequence[int]) -> np.ndarray:
    """Return the parameter permutation that makes each unit's weights contiguous in wide layers."""
    order = np.arange(parameter_count(widths))
    for (weights, _), (reordered, _) in zip(
        as_layers(order.copy(), widths)[1:], _as_training_layers(order, widths)[1:]
    ):
        reordered[:] = weights
    return order


def _is_wide(weights: np.ndarray) -> bool:
    return weights.shape[-2] * weights.shape[-1] >= WIDE_LAYER


def _dropout_masks(
    rngs: Sequence[np.random.Generator],
    rows: int,
    hidden: Sequence[int],
    dropouts: np.ndarray,
) -> Iterator[list]:
    """Yield each batch's inverted dropout masks per hidden layer, shard and rate: 0 if dropped, else 1 / (1 - rate)."""
    if not dropouts.any():
        yield from repeat([None] * len(hidden))
    size = rows * sum(hidden)
    dropouts = dropouts[:, None]
    cutoffs = (dropouts * 2**16).astype(np.uint16)
    scales = (1 / (1 - dropouts)).astype(np.float32)
    factors = _aligned_empty((len(rngs), len(dropouts), size), scales.dtype)
    keep_mask = np.empty(factors.shape, bool)
    masks = []
    start = 0
    for units in hidden:
        masks.append(
            factors[..., start : start + rows * units].reshape(
                len(rngs), -1, 1, rows, units
            )
        )
        start += rows * units
    while True:
        for rng, mask in zip(rngs, keep_mask):
            np.greater_equal(
                rng.bit_generator.random_raw(size // 4 + 1).view(np.uint16)[:size],
                cutoffs,
                out=mask,
            )
        factors[:] = keep_mask.view(np.uint8)
        factors *= scales
        yield masks


def backpropagate(
    layers: Layers,
    gradients: Layers,
    x: np.ndarray,
    y: np.ndarray,
    masks: list,
    buffers: Sequence[LayerBuffers] = (),
) -> np.ndarray:
    """Write the gradient of the batch's mean squared error into ``gradients``, and return the errors."""
    inputs = x
    buffers = buffers or _allocate_buffers(layers, y.shape[-2])
    for layer, mask, (activations, gates, _) in zip(layers, masks, buffers):
        inputs = _linear_forward(inputs, *layer)
        gates[:] = (inputs > 0).view(np.uint8)
        if mask is not None:
            gates *= mask
        inputs = np.multiply(inputs, gates, out=activations)
    errors = _linear_forward(inputs, *layers[-1]) - y

    delta = errors * (2 / y.shape[-2])
    ones = np.ones((y.shape[-2], 1), y.dtype).T
    for depth in reversed(range(len(layers))):
        (weight_grads, bias_grads), weights = gradients[depth], layers[depth][0]
        if bias_grads is not None:
            np.matmul(ones, delta, out=bias_grads)
        if not depth:
            np.matmul(x.mT, delta, out=weight_grads)
            break
        input_buffers = buffers[depth - 1]
        if _is_wide(weights):
            _backward_sparse(weights, weight_grads, input_buffers.values, delta)
        else:
            _backward_dense(weights, weight_grads, input_buffers, delta)
        delta = np.multiply(
            input_buffers.values, input_buffers.gates, out=input_buffers.values
        )
    return errors


def _backward_dense(
    weights: np.ndarray,
    weight_grads: np.ndarray,
    inputs: LayerBuffers,
    delta: np.ndarray,
) -> None:
    """Write a layer's weight gradients to ``weight_grads`` and overwrite ``inputs.values`` with its input gradients."""
    np.matmul(inputs.values.mT, delta, out=weight_grads)
    units = delta.shape[-1]
    if inputs.onward is None:
        (np.multiply if units == 1 else np.matmul)(delta, weights.mT, out=inputs.values)
    else:
        inputs.onward[..., :units, :] = weights.mT
        np.matmul(
            delta.repeat(2, axis=-1) if units == 1 else delta,
            inputs.onward,
            out=inputs.values,
        )


def _backward_sparse(
    weights: np.ndarray,
    weight_grads: np.ndarray,
    activations: np.ndarray,
    delta: np.ndarray,
) -> None:
    """Like ``_backward_dense``, but skip units that are inactive for the whole batch, as their gradients are zero."""
    is_active = (delta != 0).any(axis=-2)
    weights = weights.mT
    weight_grads = weight_grads.mT
    delta = delta.mT
    weight_grads.fill(0)
    for network in product(*map(range, is_active.shape[:-1])):
        (active_units,) = is_active[network].nonzero()
        active_delta = delta[network][active_units]
        weight_grads[network][active_units] = np.matmul(
            active_delta, activations[network]
        )
        np.matmul(
            active_delta.T,
            weights[network].take(active_units, axis=0),
            out=activations[network],
        )


def _linear_forward(
    inputs: np.ndarray, weights: np.ndarray, biases: np.ndarray | None
) -> np.ndarray:
    outputs = inputs @ weights
    return outputs if biases is None else np.add(outputs, biases, out=outputs)


def forward(layers: Layers, x: np.ndarray) -> np.ndarray:
    """Run one network's forward pass in the precision of ``x``, with dropout disabled.

    Rows are processed in fixed-size blocks so that identical rows take the same BLAS code path.
    """
    blocks = np.pad(x, ((0, -len(x) % PREDICT_BLOCK_ROWS), (0, 0))).reshape(
        -1, PREDICT_BLOCK_ROWS, x.shape[1]
    )
    outputs, stages = np.empty(blocks.shape[:2]), []
    for weights, biases in layers:
        # Expand operands to the block's shape, since broadcast operands don't use NumPy's vectorised loops.
        tiled_biases, zeros = _aligned_empty(
            (2, PREDICT_BLOCK_ROWS, weights.shape[1]), x.dtype
        )
        tiled_biases[:], zeros[:] = biases, 0
        stages.append((weights.astype(x.dtype), tiled_biases, zeros))
    for output, activations in zip(outputs, blocks):
        for weights, tiled_biases, zeros in stages[:-1]:
            activations = _linear_forward(activations, weights, tiled_biases)
            np.maximum(activations, zeros, out=activations)
        output[:] = _linear_forward(activations, *stages[-1][:-1])[:, 0]
    return outputs.ravel()[: len(x)]
