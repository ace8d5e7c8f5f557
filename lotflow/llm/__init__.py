"""Text corpus preparation for language-model training: metrics, filtering, deduplication and mixing.

Every operator takes documents with an integer `doc_id` and a `text`, and processes the full text.
Unless its docstring states otherwise:

- null text is treated as empty, and an empty input produces an empty result;
- duplicate rows and duplicate or null `doc_id`s are allowed, and each row gets its own result;
- ties are broken by ascending `doc_id`, nulls last;
- an output column replaces an input column of the same name, and all other columns pass through unchanged.

Nothing else in lotflow imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party packages installed but not this one.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
