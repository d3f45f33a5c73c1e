"""Pretrained language models for ``BatchScorer`` and ``ModelLemmatizer``.

Only the model name or path is sent to the executors, which load the model lazily on first use.
The inference libraries are optional dependencies and are imported at that point.
"""

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np

from starsift.functions.text import MIN_KEYWORD_LENGTH


class OnnxSentimentModel:
    """A text classifier exported as ``model.onnx``, ``tokenizer.json`` and ``config.json``.

    ``folder`` must be readable on every executor: a shared mount, or an archive shipped with
    ``spark-submit --archives``. A text of more than ``max_tokens`` tokens is read in consecutive
    windows, whose probabilities are averaged by their lengths, so no part of it is ignored.
    """

    def __init__(self, folder: str, max_tokens: int = 512, windows_per_run: int = 32):
        self._folder = Path(folder)
        self._max_tokens = max_tokens
        self._windows_per_run = windows_per_run

    def __call__(self, texts: list[str]) -> list[tuple[str, float]]:
        text_indices, windows = [], []
        for text_index, encoding in enumerate(self._tokenizer.encode_batch(texts)):
            for window in (encoding, *encoding.overflowing):
                text_indices.append(text_index)
                windows.append(window.ids)
        step = self._windows_per_run
        outputs = [
            self._probabilities(windows[i : i + step])
            for i in range(0, len(windows), step)
        ]
        weights = np.array([[max(len(window), 1)] for window in windows])
        text_probs = np.zeros((len(texts), len(self._labels)))
        np.add.at(text_probs, text_indices, np.concatenate(outputs) * weights)
        text_probs /= text_probs.sum(axis=1, keepdims=True)
        return [
            (self._labels[str(row.argmax())], float(row.max())) for row in text_probs
        ]

    def _probabilities(self, windows: list[list[int]]) -> np.ndarray:
        ids = np.zeros((len(windows), max(1, *map(len, windows))), np.int64)
        mask = np.zeros_like(ids)
        for row, window in enumerate(windows):
            ids[row, : len(window)], mask[row, : len(window)] = window, 1
        inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        input_feed = {
            node.name: inputs[node.name] for node in self._session.get_inputs()
        }
        logits = self._session.run(None, input_feed)[0].astype(float)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Use a single thread because Spark already runs one task per core.
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        return onnxruntime.InferenceSession(
            str(self._folder / "model.onnx"),
            options,
            providers=["CPUExecutionProvider"],
        )

    @cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(str(self._folder / "tokenizer.json"))
        tokenizer.no_padding()
        tokenizer.enable_truncation(self._max_tokens)
        return tokenizer

    @cached_property
    def _labels(self) -> dict[str, str]:
        id2label = json.loads((self._folder / "config.json").read_text())["id2label"]
        return {index: label.upper() for index, label in id2label.items()}


class SpacyLemmas:
    """Context-aware lemmatizer that uses an installed spaCy model and removes its stop words."""

    def __init__(self, model_name: str = "en_core_web_sm"):
        self._model_name = model_name

    def __call__(self, texts: list[str]) -> list[list[str]]:
        normalized_texts = (
            " ".join(re.findall("[a-z]+", text.lower())) for text in texts
        )
        return [
            [
                word.lemma_
                for word in doc
                if len(word) >= MIN_KEYWORD_LENGTH and not word.is_stop
            ]
            for doc in self._model.pipe(normalized_texts)
        ]

    @cached_property
    def _model(self):
        try:
            import spacy
        except ImportError as error:
            raise ImportError("SpacyLemmas needs spaCy on every executor") from error
        return spacy.load(self._model_name, disable=["parser", "ner"])
