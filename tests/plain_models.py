"""Simple, unoptimised reference implementations used to verify the production models."""

import numpy as np


def softmax(margins):
    exp_margins = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=-1, keepdims=True)


def standardise(x, like=None):
    like = x if like is None else like
    return (x - like.mean(axis=0)) / np.where(np.ptp(like, axis=0), like.std(axis=0), 1)


def balanced(labels):
    return len(labels) / (len(set(labels)) * np.bincount(labels)[labels])


def minimise_logistic(x, labels, weights, c=1.0):
    """Run gradient descent with momentum and return the minimised loss and a prediction function."""
    design = np.column_stack([x, np.ones(len(x))])
    one_hot = np.eye(labels.max() + 1)[labels]
    penalty_mask = np.append(np.ones(x.shape[1]), 0)[:, None]
    step_size = 1 / (1 + c * np.linalg.eigvalsh(design.T * weights @ design).max())
    theta, velocity = np.zeros((2, design.shape[1], one_hot.shape[1]))
    for _ in range(50_000):
        gradient = penalty_mask * theta + c * design.T * weights @ (
            softmax(design @ theta) - one_hot
        )
        if np.abs(gradient).max() < 1e-7:
            break
        velocity = 0.97 * velocity - step_size * gradient
        theta = theta + velocity
    log_loss = -weights @ np.log((softmax(design @ theta) * one_hot).sum(axis=1))
    loss = (penalty_mask * theta**2).sum() / 2 + c * log_loss
    return loss, lambda features: softmax(features @ theta[:-1] + theta[-1])


def minimise_elastic_net_loss(x, labels, weights, c, l1_ratio):
    """Return the minimum elastic-net logistic loss, found by proximal gradient descent."""
    design = np.column_stack([x, np.ones(len(x))])
    one_hot = np.eye(labels.max() + 1)[labels]
    step_size = 1 / (c * np.linalg.eigvalsh(design.T * weights @ design).max())
    theta = np.zeros((design.shape[1], one_hot.shape[1]))
    for _ in range(5000):
        theta -= (
            step_size * c * design.T * weights @ (softmax(design @ theta) - one_hot)
        )
        magnitudes = np.maximum(np.abs(theta[:-1]) - step_size * l1_ratio, 0) / (
            1 + step_size * (1 - l1_ratio)
        )
        theta[:-1] = np.sign(theta[:-1]) * magnitudes
    log_loss = -weights @ np.log((softmax(design @ theta) * one_hot).sum(axis=1))
    return (
        l1_ratio * magnitudes.sum()
        + (1 - l1_ratio) / 2 * (magnitudes**2).sum()
        + c * log_loss
    )


def predict_tree(tree, point):
    """Traverse the tree for one point and return the leaf values."""
    nodes = {node.number: node for node in tree}
    node = nodes[0]
    while node.values is None:
        node = nodes[node.left if point[node.feature] <= node.threshold else node.right]
    return node.values


def predict_ensemble_proba(trees, link, points):
    raw_scores = np.array(
        [
            np.sum([predict_tree(tree, point) for tree in trees], axis=0)
            for point in points
        ]
    )
    return raw_scores / len(trees) if link == "mean" else softmax(raw_scores)


def fit_regression_leaves(x, target, row_indices, max_depth):
    """Fit a greedy least-squares tree and return the row indices in each leaf."""
    candidate_splits = (
        (row_indices[column <= threshold], row_indices[column > threshold])
        for column in x[row_indices].T
        for threshold in np.unique(column)[:-1]
    )

    def squared_error(split):
        return round(sum(len(subset) * target[subset].var() for subset in split), 9)

    best_split = (
        min([(row_indices,), *candidate_splits], key=squared_error)
        if max_depth
        else (row_indices,)
    )
    if len(best_split) == 1:
        return [row_indices]
    return [
        leaf
        for subset in best_split
        for leaf in fit_regression_leaves(x, target, subset, max_depth - 1)
    ]


def fit_predict_boosting(x, labels, n_rounds, max_depth=3, learning_rate=0.1):
    """Fit one-vs-rest gradient boosting and return class probabilities for the training rows."""
    signs = 2 * np.eye(labels.max() + 1)[labels].T - 1
    margins = np.zeros(signs.shape)
    for sign, margin in zip(signs, margins):
        for round_index in range(n_rounds):
            target = 4 * sign / (1 + np.exp(2 * sign * margin)) if round_index else sign
            for leaf in fit_regression_leaves(x, target, np.arange(len(x)), max_depth):
                margin[leaf] += (learning_rate if round_index else 1) * target[
                    leaf
                ].mean()
    return softmax(margins.T)


def macro_f1(y_true, y_pred):
    scores = [
        2
        * np.sum((y_true == k) & (y_pred == k))
        / (np.sum(y_true == k) + np.sum(y_pred == k))
        for k in np.union1d(y_true, y_pred)
    ]
    return np.mean(scores)
