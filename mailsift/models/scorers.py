"""Zero-shot scorers: callables that return one logit per (text, label description) pair."""

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np

_LONG_WORD = re.compile("[A-Za-z]{5,}")
# In some model families, max_position_embeddings includes two positions that cannot hold tokens.
_RESERVED_POSITIONS = 2


def shared_word_logits(texts: list[str], descriptions: list[str]) -> list[list[int]]:
    """Score each pair without a model by counting the distinct words of five or more letters they share."""

    def extract_words(text: str) -> set[str]:
        return set(map(str.lower, _LONG_WORD.findall(text)))

    label_word_sets = [extract_words(description) for description in descriptions]
    return [
        [len(text_words & label_words) for label_words in label_word_sets]
        for text_words in map(extract_words, texts)
    ]


class EntailmentScorer:
    """A pretrained natural-language-inference model, exported to ONNX.

    `model_dir` contains model.onnx, tokenizer.json and config.json and must be readable on every
    executor, for instance through spark-submit's --archives. The model is loaded lazily inside the
    task and requires the onnxruntime and tokenizers packages on the executors.

    Texts are never truncated. A text that exceeds the model's maximum sequence length is split into
    overlapping windows, and the highest entailment logit across them is used for each hypothesis.
    """

    def __init__(self, model_dir: str, threads: int = 1):
        self.model_dir = Path(model_dir)
        self.threads = threads

    def __reduce__(self) -> tuple:
        return type(self), (str(self.model_dir), self.threads)

    def __call__(self, texts: list[str], hypotheses: list[str]) -> np.ndarray:
        windows_by_pair = [
            self._windows(text, hypothesis)
            for text in texts
            for hypothesis in hypotheses
        ]
        windows = [
            window for pair_windows in windows_by_pair for window in pair_windows
        ]
        max_length = max(map(len, windows))
        for window in windows:
            window.pad(max_length, pad_id=self._config.get("pad_token_id", 0))
        inputs = {
            "input_ids": [window.ids for window in windows],
            "attention_mask": [window.attention_mask for window in windows],
            "token_type_ids": [window.type_ids for window in windows],
        }
        input_names = [model_input.name for model_input in self._session.get_inputs()]
        logits = self._session.run(
            None, {name: np.array(inputs[name], dtype=np.int64) for name in input_names}
        )[0]
        pair_offsets = np.cumsum([0, *map(len, windows_by_pair[:-1])])
        return np.maximum.reduceat(
            logits[:, self._entailment_output], pair_offsets
        ).reshape(len(texts), len(hypotheses))

    def _windows(self, text: str, hypothesis: str) -> list:
        """Encode one pair as overlapping windows of the text, each followed by the full hypothesis."""
        premise_tokens, hypothesis_tokens = (
            self._tokenizer.encode(part, add_special_tokens=False)
            for part in (text, hypothesis)
        )
        windows = [premise_tokens]
        if max_positions := self._config.get("max_position_embeddings"):
            window_size = (
                max_positions
                - _RESERVED_POSITIONS
                - self._tokenizer.num_special_tokens_to_add(True)
                - len(hypothesis_tokens)
            )
            if window_size < 1:
                raise ValueError(
                    f"the model in {self.model_dir} has no room for a text beside {hypothesis!r}"
                )
            premise_tokens.truncate(window_size, stride=window_size // 4)
            windows += premise_tokens.overflowing
        return [
            self._tokenizer.post_process(window, hypothesis_tokens)
            for window in windows
        ]

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = self.threads
        return onnxruntime.InferenceSession(
            self.model_dir / "model.onnx", options, ["CPUExecutionProvider"]
        )

    @cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(str(self.model_dir / "tokenizer.json"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _config(self) -> dict:
        return json.loads((self.model_dir / "config.json").read_text(encoding="utf-8"))

    @cached_property
    def _entailment_output(self) -> int:
        for label, label_id in self._config["label2id"].items():
            if label.lower().startswith("entail"):
                return label_id
        raise ValueError(f"the model in {self.model_dir} has no entailment output")
