"""Turn a raw text corpus into training data for a language model.

``quality``          rank documents by quality and drop the lowest quantile
``simhash``          detect near duplicates and keep one document per cluster
``decontamination``  detect and remove benchmark contamination
``mixing``           resample possibly overlapping sources to target weights
``token_shards``     write token ids as searchable wavelet matrices
``token_counts``     count tokens without encoding every word
``personal_data``    detect and redact PII: addresses, numbers and accounts
``language``         identify the language of web pages
``url_filter``       filter URLs with handwritten and learned rules
``search``           find exact nearest neighbours by inner product
``queries``          run each of these over a directory of corpus tables

Operators read only the specified columns. They return either the id plus their result columns,
or the input rows with the schema unchanged, so other columns cannot cause name collisions.
Nothing else in the library depends on this package.
"""
