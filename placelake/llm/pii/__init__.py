"""PII detection and redaction using validated regex patterns and a skip-chain conditional random field (CRF)."""

from placelake.llm.pii.detect import find_personal_data, fit_tagger, redact

__all__ = ["find_personal_data", "fit_tagger", "redact"]
