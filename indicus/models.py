"""Pluggable text models: an embedder and an answer generator, with offline stand-ins.

Real deployments pass their own objects with the same methods. The stand-ins are
deterministic and need no network; they exercise the data flow and say nothing about
retrieval or answer quality.
"""

from __future__ import annotations

import re
import zlib

import numpy as np


class RetryableModelError(RuntimeError):
    """A quota or server error: the call may succeed if repeated."""


class HashingEmbedder:
    """Feature-hashing embedder: lower-cased word tokens hashed into signed buckets, L2-normalised."""

    def __init__(self, dim: int = 768, name: str | None = None):
        self.dim = dim
        self.name = name or f"hashing-embedder-{dim}"

    def embed(self, texts: list[str], task_type: str = "retrieval_document") -> list[np.ndarray]:
        out = []
        for text in texts:
            vec = np.zeros(self.dim, dtype=np.float64)
            for tok in re.findall(r"\w+", (text or "").lower()):
                h = zlib.crc32(tok.encode("utf-8"))
                vec[h % self.dim] += 1.0 if (h >> 31) & 1 else -1.0
            n = np.linalg.norm(vec)
            out.append((vec / n if n > 0 else vec).astype(np.float32))
        return out


class ExtractiveAnswerer:
    """Answers from the context alone: names the listed indicators and cites each by code.

    With no data in the context it says so, as a generator instructed to admit missing data would.
    """

    name = "extractive-answerer"

    def generate(self, prompt: str, instructions: str = "") -> str:
        codes = re.findall(r"^- \*\*(.+?)\*\* \((.*?)\):", prompt, flags=re.M)
        rows = re.findall(r"^\| ([^|]+) \| ([^|]+) \| ([^|]+) \| ([^|]+) \|", prompt, flags=re.M)
        data = [r for r in rows if r[0].strip() not in ("country_code", "---")]
        passages = list(dict.fromkeys(re.findall(r"^\[DOC:([^\]]+)\]", prompt, flags=re.M)))
        if not codes and not data and not passages:
            return "The available data does not cover this question."
        parts = []
        for code, name in codes:
            parts.append(f"{name} [IND:{code}]")
        if data:
            c, i, y, v = (x.strip() for x in data[-1])
            parts.append(f"latest listed value for {c} in {y} is {v} [IND:{i}]")
        parts += [f"a report has a related passage [DOC:{doc_id}]" for doc_id in passages]
        return "Based on the context: " + "; ".join(parts) + "."
