"""Text preprocessing for language-model training: filtering, deduplication, decontamination and tokenization.

Document operators require the columns ``doc_id`` and ``text``. They pass all other columns through, and an output
column replaces an input column of the same name. Empty input produces an empty result with the usual output schema.
The rest of the library doesn't depend on this subpackage.
"""
