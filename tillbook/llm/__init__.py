"""Text corpus preparation for language-model training: cleaning, deduplication, mixing and output.

Nothing else in Tillbook depends on this package.
"""

from tillbook.session import register_module_by_value

register_module_by_value(__name__)
