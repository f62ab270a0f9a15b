"""Input features, inference and training for the toxicity network.

Each word is represented by a word embedding concatenated with its pooled character n-gram embeddings,
both learned end to end. A text's score is the maximum over its windows. Labels apply to whole texts, so
training samples a text's windows by their current predicted odds: uniformly at first, then increasingly
from the highest-scoring windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyledger.llm import recurrent
from skyledger.llm.batches import batch_by_size
from skyledger.llm.sparse_embeddings import DualAveraging, Embeddings
from skyledger.llm.word_features import Features, Tokens, split_passages, tokenize_texts

_WORD_BATCH_SIZE = 2**18
_UNIQUE_WORD_BATCH_SIZE = 2**12
_WINDOW_BATCH_SIZE = 256
_STRIDES_PER_PASSAGE = 1024
_SKETCH_SIZE = 16


@dataclass(frozen=True)
class NetworkSettings:
    """Network and training hyperparameters. Only features in at least `min_texts` texts are embedded."""

    window_words: int = 128
    stride_words: int = 112
    embedding_size: int = 8
    units: int = 12
    epochs: int = 5
    steps_per_epoch: int = 40
    texts_per_step: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.5
    max_penalty: float = 0.25
    dropout: float = 0.5
    min_texts: int = 5
    seed: int = 0


@dataclass(frozen=True)
class Network:
    """Recurrent network weights and the embedding tables for words and character n-grams."""

    weights: recurrent.Weights
    words: Embeddings | DualAveraging
    grams: Embeddings | DualAveraging

    def inputs(self, features: Features) -> np.ndarray:
        """Build each word's input vector from its word embedding and pooled n-gram embeddings."""
        pooled_grams = np.add.reduceat(
            self.grams.of(features.grams), features.bounds[:-1]
        ) * _pooling_weights(features)
        return np.hstack(
            [self.words.of(features.words), pooled_grams], dtype=np.float32
        )

    def logits(
        self, tokens: Tokens, text: np.ndarray, start: np.ndarray, length: int
    ) -> np.ndarray:
        """Compute the logit of each window, given its `text` index and `start` offset."""
        vocab_batches = batch_by_size(
            tokens.vocabulary, _UNIQUE_WORD_BATCH_SIZE, lambda _: 1
        )
        vectors = np.concatenate(
            [self.inputs(Features.of(words)) for words in vocab_batches]
        )
        projected = recurrent.project(self.weights, vectors)
        token_ids = np.append(tokens.indices, -1)
        logits = np.empty(len(text))
        for offset in range(0, len(text), _WINDOW_BATCH_SIZE):
            batch = slice(offset, offset + _WINDOW_BATCH_SIZE)
            windows = token_ids[tokens.positions(text[batch], start[batch], length)]
            logits[batch] = recurrent.forward(self.weights, projected, windows).logits
        return logits


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model. If trained on fewer than two classes, it has no network and predicts `base_rate`."""

    settings: NetworkSettings
    base_rate: float
    network: Network | None = None

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability over its windows, or 0 if it has no words."""
        length = self.settings.window_words
        stride = self.settings.stride_words
        scores = np.zeros(len(texts))
        passages = split_passages(texts, length, stride * _STRIDES_PER_PASSAGE)
        for batch in batch_by_size(
            passages, _WORD_BATCH_SIZE, lambda passage: len(passage[1])
        ):
            text_ids, words = zip(*batch)
            tokens = Tokens.of(words)
            passage_ids, starts = tokens.window_starts(length, stride)
            np.maximum.at(
                scores,
                np.array(text_ids)[passage_ids],
                self._probabilities(tokens, passage_ids, starts),
            )
        return scores

    def _probabilities(
        self, tokens: Tokens, text: np.ndarray, start: np.ndarray
    ) -> np.ndarray | float:
        if self.network is None:
            return self.base_rate
        # Training batches are class-balanced, so add the prior log-odds to restore the true base rate.
        prior = np.log(self.base_rate / (1 - self.base_rate))
        return recurrent.sigmoid(
            self.network.logits(tokens, text, start, self.settings.window_words) + prior
        )


def fit(
    texts: pa.Array, toxic: np.ndarray, base_rate: float, settings: NetworkSettings
) -> ToxicityModel:
    """Train the network on labelled texts using class-balanced batches."""
    examples = _drop_near_duplicates(list(tokenize_texts(texts)), toxic)
    labels = np.array([label for _, label in examples], bool)
    class_indices = np.flatnonzero(~labels), np.flatnonzero(labels)
    if not all(map(len, class_indices)):
        return ToxicityModel(settings, base_rate)

    tokens = Tokens.of([words for words, _ in examples])
    rng = np.random.default_rng(settings.seed)
    trainer = _Trainer(tokens, min(map(len, class_indices)), settings, rng)
    text_ids, starts = tokens.window_starts(
        settings.window_words, settings.stride_words
    )
    logits = np.zeros(len(text_ids))
    samples_per_class = settings.texts_per_step // 2
    for epoch in range(settings.epochs):
        if epoch:
            logits = trainer.frozen().logits(
                tokens, text_ids, starts, settings.window_words
            )
        sampling_probs = _window_sampling_probabilities(logits, text_ids, labels)
        learning_rate = settings.learning_rate * (1 - epoch / settings.epochs)
        for _ in range(settings.steps_per_epoch):
            batch = np.concatenate(
                [
                    rng.choice(len(text_ids), samples_per_class, p=p)
                    for p in sampling_probs
                ]
            )
            positions = tokens.positions(
                text_ids[batch], starts[batch], settings.window_words
            )
            trainer.step(positions, labels[text_ids[batch]], learning_rate)
    return ToxicityModel(settings, base_rate, trainer.frozen())


def _window_sampling_probabilities(
    logits: np.ndarray, text: np.ndarray, toxic: np.ndarray
) -> list[np.ndarray]:
    """Return the window sampling distributions for the clean and toxic classes.

    Toxic texts have equal weight, divided among their windows in proportion to the predicted odds. Every
    window of a clean text is clean, so half of the clean samples are drawn as hard negatives.
    """
    odds = np.exp(np.clip(logits, -30, 30))
    weights = odds / np.bincount(text, odds)[text]
    clean = weights * ~toxic[text]
    hard_negatives = odds / (1 + odds) * ~toxic[text]
    return [
        (clean / clean.sum() + hard_negatives / hard_negatives.sum()) / 2,
        weights * toxic[text] / toxic.sum(),
    ]


class _Trainer:
    """Trains a network on tokenized texts. `minority_count` is the number of texts in the smaller class."""

    def __init__(
        self,
        tokens: Tokens,
        minority_count: int,
        settings: NetworkSettings,
        rng: np.random.Generator,
    ):
        # The penalty approximates the gradient signal of a feature seen in only two minority-class texts.
        penalty = min(
            settings.max_penalty, (settings.texts_per_step / minority_count) ** 0.5
        )
        table_args = settings.embedding_size, settings.embedding_rate, penalty
        min_texts = min(settings.min_texts, minority_count)
        tables = [
            DualAveraging(features, *table_args)
            for features in _common_features(tokens, min_texts)
        ]
        weights = recurrent.initial_weights(
            2 * settings.embedding_size, settings.units, rng
        )
        self._network = Network(weights, *tables)
        self._adam = recurrent.Adam(weights)
        self._tokens = tokens
        self._settings = settings
        self._random = rng

    def step(
        self, positions: np.ndarray, toxic: np.ndarray, learning_rate: float
    ) -> None:
        """Run one training step on a batch of windows, using cross-entropy loss and word dropout."""
        network = self._network
        weights = self._network.weights
        word_ids, inverse = np.unique(
            self._tokens.indices[positions], return_inverse=True
        )
        features = Features.of(self._tokens.vocabulary[index] for index in word_ids)
        vectors = np.pad(network.inputs(features), ((0, 1), (0, 0)))
        is_dropped = self._random.random(positions.shape) < self._settings.dropout
        windows = np.select(
            [positions < 0, is_dropped],
            [-1, len(word_ids)],
            inverse.reshape(positions.shape),
        )

        trace = recurrent.forward(
            weights, recurrent.project(weights, vectors), windows, keep_steps=True
        )
        d_logits = (recurrent.sigmoid(trace.logits) - toxic) / len(toxic)
        gradients, d_vectors = recurrent.backward(
            weights, vectors, windows, trace, d_logits
        )
        d_words, d_pooled_grams = np.split(d_vectors[:-1], 2, axis=1)
        d_grams = np.repeat(
            d_pooled_grams * _pooling_weights(features),
            np.diff(features.bounds),
            axis=0,
        )
        self._adam.step(gradients, learning_rate)
        network.words.step(features.words, d_words)
        network.grams.step(features.grams, d_grams)

    def frozen(self) -> Network:
        """Return the network with only its non-zero embeddings."""
        return Network(
            self._network.weights,
            self._network.words.frozen(),
            self._network.grams.frozen(),
        )


def _common_features(tokens: Tokens, min_texts: int) -> list[np.ndarray]:
    """Return the word and n-gram hashes seen at least `min_texts` times, counting each word once per text."""
    word_ids = np.concatenate(
        [np.unique(ids) for ids in np.split(tokens.indices, tokens.bounds[1:-1])]
    )
    doc_freq = np.bincount(word_ids)
    words = []
    grams = []
    for offset in range(0, len(doc_freq), _UNIQUE_WORD_BATCH_SIZE):
        batch = slice(offset, offset + _UNIQUE_WORD_BATCH_SIZE)
        features = Features.of(tokens.vocabulary[batch])
        words.append(features.words[doc_freq[batch] >= min_texts])
        grams.append(
            _sum_by_key(
                features.grams, np.repeat(doc_freq[batch], np.diff(features.bounds))
            )
        )
    unique_grams, gram_counts = _sum_by_key(*map(np.concatenate, zip(*grams)))
    return [np.concatenate(words), unique_grams[gram_counts >= min_texts]]


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts)


def _pooling_weights(features: Features) -> np.ndarray:
    return np.diff(features.bounds)[:, None] ** -0.5


def _drop_near_duplicates(
    texts: list[list[bytes]], labels: np.ndarray
) -> list[tuple[list[bytes], bool]]:
    """Drop empty texts and near-duplicates of earlier texts with the same label.

    Near-duplicates would make every word they share look predictive of the label.
    """
    tokens = Tokens.of(texts)
    seen = set()
    examples = []
    token_hashes = Features.of(tokens.vocabulary).words[tokens.indices]
    for words, label, hashes in zip(
        texts, labels, np.split(token_hashes, tokens.bounds[1:-1])
    ):
        shingle_hashes = (
            hashes
            + np.uint64(3) * np.roll(hashes, 1)
            + np.uint64(9) * np.roll(hashes, 2)
        )
        sketch = {
            (bool(label), value)
            for value in np.unique(shingle_hashes)[:_SKETCH_SIZE].tolist()
        }
        if len(sketch & seen) < 0.75 * len(sketch):
            examples.append((words, bool(label)))
        seen |= sketch
    return examples
