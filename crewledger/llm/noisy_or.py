"""Multiple-instance logistic regression: a bag is positive if any of its instances is.

Only bags are labelled. The probability that a bag is positive is one minus the product of the
probabilities that its instances are negative (the noisy-OR model of Viola, Platt and Zhang, 2005).
"""

from dataclasses import dataclass

import numpy as np

# Probability that a bag is mislabelled. Prevents a single bad label from dominating the fit.
_LABEL_NOISE = 1e-3
_INITIAL_BIAS = -3.0


@dataclass(frozen=True)
class Bags:
    """Labelled bags of instances with sparse features.

    Instance ``i`` occurs ``repeats[i]`` times in ``bag[i]``. Features are in coordinate format:
    entry ``k`` is one occurrence of ``feature[k]`` in ``instance[k]``. ``weights`` holds the sample
    weights, i.e. the number of bags each bag represents.
    """

    labels: np.ndarray
    weights: np.ndarray
    bag: np.ndarray
    repeats: np.ndarray
    instance: np.ndarray
    feature: np.ndarray


def logits_to_hazards(logits: np.ndarray) -> np.ndarray:
    """Convert instance logits to hazards, ``-log P(negative)``, which are additive within a bag."""
    return np.logaddexp(0, logits)


def hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    """Return the probability that an instance or bag with the given hazard is positive."""
    return -np.expm1(-hazard)


def fit_noisy_or(
    bags: Bags, penalties: np.ndarray, steps: int = 400, learning_rate: float = 0.2
) -> tuple[float, np.ndarray]:
    """Fit the bias and non-negative feature weights by maximum likelihood, using projected Adam.

    ``penalties`` holds the L1 penalty for each weight, which keeps most weights at zero.
    """
    params = np.append(np.zeros(len(penalties)), _INITIAL_BIAS)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        gradient = _loss_gradient(bags, params[-1], params[:-1]) + np.append(
            penalties, 0
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8
        params -= (
            learning_rate
            * min(1, 4 * (1 - step / steps))
            * first_moment
            / (1 - 0.9**step)
            / scale
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return float(params[-1]), params[:-1]


def _loss_gradient(bags: Bags, bias: float, weights: np.ndarray) -> np.ndarray:
    """Return the negative log-likelihood gradient for the weights, followed by the bias."""
    scores = np.bincount(bags.instance, weights[bags.feature], len(bags.bag))
    hazard = logits_to_hazards(bias + scores)
    p_negative = np.exp(-np.bincount(bags.bag, hazard * bags.repeats, len(bags.labels)))
    noise = _LABEL_NOISE
    bag_grad = p_negative / np.where(
        bags.labels, p_negative - 1 - noise, p_negative + noise
    )
    logit_grad = (
        (bag_grad * bags.weights)[bags.bag]
        * bags.repeats
        * hazard_to_probability(hazard)
    )
    weight_grad = np.bincount(bags.feature, logit_grad[bags.instance], len(weights))
    return np.append(weight_grad, logit_grad.sum())
