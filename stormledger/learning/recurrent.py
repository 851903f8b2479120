"""A small LSTM that maps a sequence to a vector of probabilities, with distributed training and inference.

Each training step is one Spark job: every task sums the gradient over its partition, Spark aggregates the partial
sums, and Adam updates the weights. The model is therefore independent of how the examples are partitioned, and
only gradients and weights (a few thousand values) ever leave the executors.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BATCH_SIZE = 1024
_LEARNING_RATE = 0.1

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _column_to_matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].flatten().to_numpy().reshape(batch.num_rows, -1)


@dataclass(frozen=True)
class Network:
    """An LSTM that maps ``steps``, a flat list of ``inputs`` features per time step, to ``outputs`` probabilities.

    The last value in ``steps`` is used as the prior log odds, so the network only has to learn the residual.
    """

    inputs: int
    hidden: int
    outputs: int
    weights: list[float]

    @classmethod
    def untrained(cls, inputs: int, hidden: int, outputs: int, seed: int) -> "Network":
        """Initialise a network with small random gate weights and zero output weights, so it predicts the prior."""
        gate_weights = np.random.default_rng(seed).normal(
            0, 0.1, (inputs + hidden + 1) * 4 * hidden
        )
        return cls(
            inputs,
            hidden,
            outputs,
            gate_weights.tolist() + [0.0] * ((hidden + 1) * outputs),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the ``steps`` column with the predicted ``probabilities``."""

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                probabilities, _, _ = self.forward(
                    np.array(self.weights), _column_to_matrix(batch, "steps")
                )
                yield batch.drop_columns("steps").append_column(
                    "probabilities", pa.array(list(probabilities))
                )

        schema_df = df.drop("steps").withColumn(
            "probabilities", F.lit(None).cast("array<double>")
        )
        return df.mapInArrow(predict_batches, schema_df.schema)

    def mean_gradient(self, examples: DataFrame) -> np.ndarray:
        """Compute the gradient of the mean log loss over all examples."""

        def sum_gradients(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            weights = np.array(self.weights)
            total = np.zeros(len(self.weights))
            count = 0
            for batch in batches:
                for start in range(0, batch.num_rows, _BATCH_SIZE):
                    chunk = batch.slice(start, _BATCH_SIZE)
                    total += chunk.num_rows * self.gradient(
                        weights,
                        _column_to_matrix(chunk, "steps"),
                        _column_to_matrix(chunk, "targets"),
                    )
                    count += chunk.num_rows
            yield pa.record_batch({"examples": [count], "slopes": [total]})

        mean_gradients = (
            examples.mapInArrow(sum_gradients, "examples bigint, slopes array<double>")
            .select("examples", F.posexplode("slopes").alias("position", "slope"))
            .groupBy("position")
            .agg(F.sum("slope") / F.sum("examples"))
        )
        return np.array([gradient for _, gradient in sorted(mean_gradients.collect())])

    def _layers(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split the flat weights into the gate and output matrices. The last row of each is its bias."""
        gate_weights, output_weights = np.split(
            weights, [(self.inputs + self.hidden + 1) * 4 * self.hidden]
        )
        return gate_weights.reshape(-1, 4 * self.hidden), output_weights.reshape(
            -1, self.outputs
        )

    def forward(
        self, weights: np.ndarray, steps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list]:
        """Return a batch's probabilities, final hidden state (with bias column) and cached per-step activations."""
        gate_weights, output_weights = self._layers(weights)
        ones = np.ones((len(steps), 1))
        hidden = cell = np.zeros((len(steps), self.hidden))
        cache = []
        for step in steps.reshape(len(steps), -1, self.inputs).swapaxes(0, 1):
            step_input = np.hstack([step, hidden, ones])
            input_gate, forget_gate, output_gate, candidate = np.hsplit(
                _sigmoid(step_input @ gate_weights), 4
            )
            prev_cell = cell
            cell = forget_gate * cell + input_gate * (2 * candidate - 1)
            tanh_cell = np.tanh(cell)
            hidden = output_gate * tanh_cell
            cache.append(
                (
                    step_input,
                    input_gate,
                    forget_gate,
                    output_gate,
                    candidate,
                    prev_cell,
                    tanh_cell,
                )
            )
        final_hidden = np.hstack([hidden, ones])
        return (
            _sigmoid(steps[:, -1:] + final_hidden @ output_weights),
            final_hidden,
            cache,
        )

    def gradient(
        self, weights: np.ndarray, steps: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean log loss using backpropagation through time."""
        gate_weights, output_weights = self._layers(weights)
        probabilities, final_hidden, cache = self.forward(weights, steps)
        d_logits = (probabilities - targets) / targets.size
        d_hidden = d_logits @ output_weights[:-1].T
        d_cell = 0.0
        d_gate_weights = np.zeros_like(gate_weights)
        for (
            step_input,
            input_gate,
            forget_gate,
            output_gate,
            candidate,
            prev_cell,
            tanh_cell,
        ) in reversed(cache):
            d_cell = d_cell + d_hidden * output_gate * (1 - tanh_cell**2)
            gates = np.hstack([input_gate, forget_gate, output_gate, candidate])
            d_gates = [
                d_cell * (2 * candidate - 1),
                d_cell * prev_cell,
                d_hidden * tanh_cell,
                d_cell * 2 * input_gate,
            ]
            d_preactivations = np.hstack(d_gates) * gates * (1 - gates)
            d_gate_weights += step_input.T @ d_preactivations
            d_hidden = d_preactivations @ gate_weights[self.inputs : -1].T
            d_cell = d_cell * forget_gate
        return np.concatenate(
            [d_gate_weights.ravel(), (final_hidden.T @ d_logits).ravel()]
        )


def train(network: Network, examples: DataFrame, passes: int) -> Network:
    """Return the network after ``passes`` full-batch Adam updates on ``steps`` and their binary ``targets``."""
    examples = examples.select("steps", "targets")
    if examples.isEmpty():
        return network
    first_moment = second_moment = 0.0
    for step in range(1, passes + 1):
        gradient = network.mean_gradient(examples)
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / passes)
        network = replace(
            network, weights=(network.weights - learning_rate * direction).tolist()
        )
    return network
