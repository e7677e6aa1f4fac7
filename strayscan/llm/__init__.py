"""Text corpus preprocessing for LLM training. The rest of the library does not depend on this.

| Module            | Purpose                                                          |
| ----------------- | ---------------------------------------------------------------- |
| `quality`         | Score document quality using rules with learned accuracies       |
| `boilerplate`     | Remove lines shared by many pages of the same site               |
| `near_duplicates` | Group documents by the Jaccard similarity of their word n-grams  |
| `repeats`         | Deduplicate long substrings using a suffix array                 |
| `decontamination` | Detect benchmark passages in documents                           |
| `secret_scan`     | Detect credentials; a random forest filters out false positives  |
| `mixing`          | Downsample and upsample documents to match source weights        |
| `chat`            | Render conversations in a parseable format, with a loss mask     |
| `token_files`     | Write flat token files and count tokens per document             |
| `warc`, `fixity`  | Write web archives; locate corruption by comparing two replicas  |

`queries` applies these to the tables in a data directory. The remaining modules are helpers.
"""
