"""Operators for preparing language model training data from crawled pages and documents.

* ``warc``, ``site_templates``: web archives and main content extraction
* ``language``, ``host_quality``: language detection and quality filtering
* ``near_duplicates``, ``repeated_spans``, ``decontamination``: deduplication and decontamination
* ``bpe``, ``packing``, ``chat``: tokenization, sequence packing and loss masks

All operators follow the same input conventions. Null text is treated as empty, and an empty DataFrame produces an
empty result with the usual schema. Extra columns are passed through or ignored regardless of name, except that an
output column replaces an input column of the same name. Nothing else in the library depends on this package.
"""
