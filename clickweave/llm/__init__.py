"""Operators that prepare text for language-model training: licence scans,
quality scores and rules, decontamination, near-duplicate groups, language
identification, language-model scores, chat formatting, sequence packing and
cross-site line removal."""
