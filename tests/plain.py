"""Naive single-machine implementations of the text and model logic, used as a reference for the Spark jobs."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np

NEGATIONS = {"no", "not", "nor", "never", "none", "neither", "cannot"}

# Python treats the four information separators (U+001C to U+001F) as whitespace, but Unicode does not.
_URL_PATTERN = re.compile(r"(https?://|www\.)[\S\x1c-\x1f]+")


def words(text: str | None) -> list[str]:
    return re.findall("[a-z0-9]+", _URL_PATTERN.sub(" ", (text or "").lower()))


def terms(text: str | None, stop_words) -> Counter:
    tokens = [
        word
        for word in words(text)
        if len(word) > 1 and (word not in stop_words or word in NEGATIONS)
    ]
    return Counter(tokens + [" ".join(bigram) for bigram in pairwise(tokens)])


def features(texts: list[str], stop_words) -> tuple[list[str], np.ndarray]:
    """Return the vocabulary and a dense TF-IDF matrix with a trailing intercept column of ones."""
    term_counts = [terms(text, stop_words) for text in texts]
    doc_freq = Counter(term for tf in term_counts for term in tf)
    vocabulary = sorted(term for term, count in doc_freq.items() if count >= 2)
    idf = [math.log((1 + len(texts)) / (1 + doc_freq[term])) + 1 for term in vocabulary]
    matrix = (
        np.array(
            [
                [1 + math.log(tf[term]) if term in tf else 0 for term in vocabulary]
                for tf in term_counts
            ]
        )
        * idf
    )
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
    return vocabulary, np.column_stack([matrix, np.ones(len(texts))])


class SoftmaxRegression:
    """Class-balanced, L2-regularised softmax regression on a dense matrix, solved with Newton's method."""

    def __init__(self, matrix: np.ndarray, labels: list[str], penalty: float = 1.0):
        self.matrix = matrix
        self.truth = np.array(
            [
                [label == class_label for class_label in sorted(set(labels))]
                for label in labels
            ],
            float,
        )
        self.weights = self.truth @ (
            len(labels) / self.truth.shape[1] / self.truth.sum(axis=0)
        )
        self.penalties = np.append(np.full(matrix.shape[1] - 1, penalty), 0)

    def probabilities(self, parameters: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(self.matrix @ parameters.T)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def objective(self, parameters: np.ndarray) -> float:
        true_class_probs = (self.probabilities(parameters) * self.truth).sum(axis=1)
        return (
            -self.weights @ np.log(true_class_probs)
            + np.sum(self.penalties * parameters**2) / 2
        )

    def minimum(self) -> float:
        classes = range(self.truth.shape[1])
        parameters = np.zeros((len(classes), self.matrix.shape[1]))
        for _ in range(15):
            p = self.probabilities(parameters)
            gradient = (
                (p - self.truth).T * self.weights
            ) @ self.matrix + self.penalties * parameters
            hessian_weights = [
                [self.weights * p[:, a] * ((a == b) - p[:, b]) for b in classes]
                for a in classes
            ]
            hessian = np.block(
                [
                    [
                        (self.matrix.T * block_weights) @ self.matrix
                        for block_weights in row
                    ]
                    for row in hessian_weights
                ]
            )
            hessian += np.diag(np.tile(self.penalties + 1e-9, len(classes)))
            parameters -= np.linalg.solve(hessian, gradient.ravel()).reshape(
                parameters.shape
            )
        assert np.abs(gradient).max() < 1e-6
        return self.objective(parameters)
