"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless
documented otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD;
- text is never truncated, regardless of its length;
- a null or duplicate `doc_id` is passed through, and each row gets its own result;
- other columns are ignored by reporting operators and preserved by operators that filter or transform,
  regardless of their names;
- an empty input produces an empty output.
"""
