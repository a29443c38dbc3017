"""Category vocabularies that determine the count and indicator columns of a feature table."""

import json
from dataclasses import dataclass

from creditloom.functions.names import column_names

# Loan products available to applicants.
CONTRACT_TYPES = ("Cash loans", "Revolving loans")

# Loan types reported by the credit bureau.
CREDIT_TYPES = (
    "Another type of loan",
    "Car loan",
    "Cash loan (non-earmarked)",
    "Consumer credit",
    "Credit card",
    "Interbank credit",
    "Loan for business development",
    "Loan for purchase of shares (margin lending)",
    "Loan for the purchase of equipment",
    "Loan for working capital replenishment",
    "Microloan",
    "Mortgage",
    "Real estate loan",
    "Unknown type of loan",
)

# Credit types that can appear on an enquiry.
ENQUIRY_TYPES = tuple(sorted((*CREDIT_TYPES, *CONTRACT_TYPES, "Mobile operator loan")))

# Feature name prefix for each categorical column.
FEATURE_PREFIXES = {
    "name_contract_type": "NAME_CONTRACT_TYPE_",
    "credit_type": "credit_type_count_",
    "enquiry_type": "enquiry_type_count_",
}


@dataclass(frozen=True)
class Vocabulary:
    """The categories to encode as features for each categorical column.

    Scoring uses the vocabulary saved with the model, so a category missing from an input batch
    still gets an all-zero column, and unseen categories are ignored.
    """

    name_contract_type: tuple[str, ...] = CONTRACT_TYPES
    credit_type: tuple[str, ...] = CREDIT_TYPES
    enquiry_type: tuple[str, ...] = ENQUIRY_TYPES

    def features(self, column: str) -> dict[str, str]:
        """Return a mapping from feature column name to category for a categorical column.

        Colliding names are disambiguated. Categories in the default vocabulary keep their usual names.
        """
        prefix = FEATURE_PREFIXES[column]
        categories = getattr(self, column)
        default_labels = {
            prefix + category for category in getattr(DEFAULT_VOCABULARY, column)
        }
        return dict(
            zip(
                column_names(
                    [prefix + category for category in categories], default_labels
                ),
                categories,
            )
        )

    @classmethod
    def from_json(cls, text: str) -> "Vocabulary":
        """Parse a JSON object that maps each column to a list of categories."""
        return cls(
            **{
                column: tuple(categories)
                for column, categories in json.loads(text).items()
            }
        )


DEFAULT_VOCABULARY = Vocabulary()
