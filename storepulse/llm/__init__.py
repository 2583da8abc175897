"""Text corpus preprocessing for language model training.

Unless noted otherwise, operators take a DataFrame with an integer `doc_id` and a string `text`.
Other columns are ignored regardless of name, and filters pass them through unchanged. Null text is
treated as empty. Ids may be null or duplicated: each input row gets its own result, and empty input
produces empty output. Texts are never truncated; each must fit in task memory several times over.
"""
