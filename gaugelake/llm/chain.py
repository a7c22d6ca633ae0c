"""Forward-backward algorithm for linear-chain models, batched over sequences of widely varying length."""

import numpy as np

LANE_LENGTH = 48
TOLERANCE = 1e-7


def forward_backward(
    emission_scores: np.ndarray, transition_scores: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the label posteriors at each position and the expected transition counts.

    Args:
        emission_scores: Log potential of each label (rows) at each position (columns) of the concatenated sequences.
        transition_scores: Log potential of a transition from the row label to the column label.
        is_start: Boolean mask marking the first position of each sequence.
    """
    emissions = np.exp(emission_scores - emission_scores.max(axis=0), dtype=float)
    transitions = np.exp(transition_scores - transition_scores.max())
    forward_messages = _compute_messages(emissions, transitions.T, is_start)
    backward_messages = _compute_messages(
        emissions[:, ::-1], transitions, np.append(is_start[1:], True)[::-1]
    )[:, ::-1]

    forward_beliefs = forward_messages * emissions
    backward_beliefs = emissions * backward_messages
    posteriors = forward_beliefs * backward_messages
    pair_normalizers = (
        (transitions.T @ forward_beliefs[:, :-1]) * backward_beliefs[:, 1:]
    ).sum(axis=0)
    expected_counts = transitions * (
        (forward_beliefs[:, :-1] * (~is_start[1:] / pair_normalizers))
        @ backward_beliefs[:, 1:].T
    )
    return posteriors / posteriors.sum(axis=0), expected_counts


def _compute_messages(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the unnormalized message to each position from the preceding positions in its sequence.

    The chain is split into fixed-length lanes that are processed in parallel, each from an estimated initial message.
    A lane is recomputed whenever the previous lane's outgoing message changes. The initial message's influence decays
    quickly, so two passes usually suffice, and the result always converges to that of a single sequential pass.
    """
    n_labels, length = emissions.shape
    padding = -length % LANE_LENGTH
    lanes = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1).reshape(
        n_labels, -1, LANE_LENGTH
    )
    lanes = lanes.transpose(2, 0, 1)
    start_masks = np.pad(is_start, (0, padding)).reshape(-1, LANE_LENGTH).T
    messages = np.empty(lanes.shape)
    initial_messages = np.ones((n_labels, lanes.shape[2] + 1))

    stale_lanes = np.arange(lanes.shape[2])
    while len(stale_lanes):
        message = initial_messages[:, stale_lanes]
        step_messages = []
        for emission, start_mask in zip(
            lanes.take(stale_lanes, axis=2), start_masks.take(stale_lanes, axis=1)
        ):
            step_messages.append(np.where(start_mask, 1.0, message))
            belief = step_messages[-1] * emission
            message = transitions @ (belief / belief.sum(axis=0))
        messages[:, :, stale_lanes] = step_messages
        has_changed = (
            np.abs(message - initial_messages[:, stale_lanes + 1]) > TOLERANCE * message
        ).any(axis=0)
        initial_messages[:, stale_lanes + 1] = message
        stale_lanes = stale_lanes[has_changed & (stale_lanes + 1 < lanes.shape[2])] + 1
    return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :length]
