"""Simple row-by-row reference implementations of the models."""

import numpy as np


def predict_with_trees(trees: list[dict], features: dict) -> float:
    total = 0.0
    for tree in trees:
        node = 0
        while node >= 0:
            goes_left = features[tree["split_feature"][node]] <= tree["threshold"][node]
            node = tree["left_child" if goes_left else "right_child"][node]
        total += tree["leaf_value"][-node - 1]
    return total


def predict_with_network(network, x) -> list[float]:
    rows = network.tensor_rows()
    tensors = {
        row["tensor_name"]: np.reshape(row["weights"], row["shape"]).astype(float)
        for row in rows
    }
    values = [np.array([value], float) for value in x]
    for layer in range(1, network.architecture.layers + 1):
        w, u, b, c = (tensors[f"{name}_{layer}"] for name in "wubc")
        hidden = cell_state = np.zeros(network.architecture.units)
        for step, x_t in enumerate(values):
            if network.architecture.cell == "gru":
                (x_r, x_z, x_n), (h_r, h_z, h_n) = np.split(w @ x_t + b, 3), np.split(
                    u @ hidden + c, 3
                )
                update_gate = _sigmoid(x_z + h_z)
                hidden = (1 - update_gate) * np.tanh(
                    x_n + _sigmoid(x_r + h_r) * h_n
                ) + update_gate * hidden
            else:
                pre_i, pre_f, pre_g, pre_o = np.split(w @ x_t + b + u @ hidden + c, 4)
                cell_state = _sigmoid(pre_f) * cell_state + _sigmoid(pre_i) * np.tanh(
                    pre_g
                )
                hidden = _sigmoid(pre_o) * np.tanh(cell_state)
            values[step] = hidden
    return (tensors["w_out"] @ values[-1] + tensors["b_out"]).tolist()


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))
