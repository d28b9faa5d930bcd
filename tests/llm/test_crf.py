"""Test the conditional random field against brute-force enumeration of all tag paths."""

from itertools import pairwise, product

import numpy as np
import pytest

from orderloom.llm import crf
from orderloom.llm.crf import CRF, TokenSequences

NUM_TAGS = 3
CHAIN_START_MASK = np.array([1, 0, 0, 1, 1, 0, 0, 0, 0, 0, 1, 0], bool)


@pytest.fixture(
    autouse=True, params=[256, 2, 0], ids=["by steps", "both ways", "by products"]
)
def short_chain(request, monkeypatch):
    monkeypatch.setattr(crf, "_SHORT_CHAIN", request.param)


def random_chains(rng):
    return TokenSequences.of(
        list(rng.integers(0, 5, (2, 8)).astype(np.uint64)),
        rng.integers(0, 8, len(CHAIN_START_MASK)),
        CHAIN_START_MASK,
    )


def compute_path_probabilities(model, chains):
    """Yield, for each chain, a mapping of every possible tag sequence to its probability."""
    scores = model.scores_by_kind(chains)[:, chains.kinds]
    for emissions in np.split(scores, np.cumsum(chains.lengths)[:-1], axis=1):
        weights = {
            path: np.exp(
                emissions[path, range(len(path))].sum()
                + sum(model.transitions[pair] for pair in pairwise([0, *path, 0]))
            )
            for path in product(range(NUM_TAGS), repeat=emissions.shape[1])
        }
        total = sum(weights.values())
        yield {path: weight / total for path, weight in weights.items()}


@pytest.mark.parametrize("seed", range(12))
def test_marginals_and_best_tags_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    chains = random_chains(rng)
    features = np.unique(chains.features)
    # The stronger the bias toward tag 0, the more tokens the Viterbi recursion can skip.
    weights = rng.normal(size=(NUM_TAGS, len(features))) + np.array(
        [[seed / 5], [0], [0]]
    )
    model = CRF(features, weights, rng.normal(size=(NUM_TAGS, NUM_TAGS)))
    expected_marginals = []
    decoded = np.split(model.best_tags(chains), np.cumsum(chains.lengths)[:-1])
    for path_probs, best_path in zip(
        compute_path_probabilities(model, chains), decoded, strict=True
    ):
        # Tokens of the same type can produce ties, in which case any top-scoring path is valid.
        assert path_probs[tuple(best_path)] == pytest.approx(
            max(path_probs.values()), rel=1e-12
        )
        for i in range(len(next(iter(path_probs)))):
            expected_marginals.append(
                [
                    sum(p for path, p in path_probs.items() if path[i] == tag)
                    for tag in range(NUM_TAGS)
                ]
            )
    assert model.marginals(chains).T == pytest.approx(np.array(expected_marginals))


def test_training_maximizes_l2_regularized_likelihood():
    rng = np.random.default_rng(0)
    chains = random_chains(rng)
    tags = rng.integers(0, NUM_TAGS, len(CHAIN_START_MASK))

    def objective(model):
        true_paths = np.split(tags, np.cumsum(chains.lengths)[:-1])
        log_likelihood = sum(
            np.log(path_probs[tuple(path)])
            for path_probs, path in zip(
                compute_path_probabilities(model, chains), true_paths
            )
        )
        return (
            log_likelihood
            - ((model.weights**2).sum() + (model.transitions**2).sum()) / 4
        )

    trained_model = CRF.train(chains, tags, NUM_TAGS, penalty=0.5, iterations=200)
    for _ in range(10):
        perturbed_params = (
            values + rng.normal(0, 0.01, values.shape)
            for values in (trained_model.weights, trained_model.transitions)
        )
        assert objective(CRF(trained_model.features, *perturbed_params)) < objective(
            trained_model
        )
