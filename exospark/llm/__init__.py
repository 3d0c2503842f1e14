"""Text corpus preparation for language-model training: filtering, deduplication, decontamination and packing.

The rest of the library does not depend on this package. All operators handle edge cases the same way:

* Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the text that sorts last.
* Null text is treated as an empty string, and long texts are never truncated.
* Operators read only the columns they name, so extra input columns can't collide with output columns.
* Empty input produces an empty result with the usual schema.
"""
