"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

| Module | What it does |
| --- | --- |
| ``quality`` | Scores documents with a conditional random field over their lines |
| ``language`` | Identifies the language using logistic regression on character n-grams |
| ``pii`` | Detects and redacts personal data and secrets |
| ``licenses`` | Detects licence notices with ordered signature rules |
| ``minhash`` | Clusters near-duplicate documents |
| ``embedding_dedup`` | Clusters near-duplicate vectors |
| ``repeats`` | Removes repeated passages using suffix arrays |
| ``decontamination`` | Detects benchmark contamination |
| ``mixing`` | Samples sources to match target weights |
| ``token_files`` | Writes and reads token ids in entropy-coded files |

Operators take a DataFrame with ``doc_id`` (bigint) and ``text``. ``queries`` applies each to a directory of tables.
"""
