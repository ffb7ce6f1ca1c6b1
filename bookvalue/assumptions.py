"""Business assumptions: lifetime value projection settings and the product catalogue."""

from dataclasses import dataclass

DEFAULT_SEED = 42


@dataclass(frozen=True)
class Projection:
    """Discount rate and horizon used to project a customer's annual margin."""

    discount_rate: float = 0.10
    horizon_years: int = 5

    def __post_init__(self) -> None:
        if self.horizon_years < 1:
            raise ValueError(
                f"horizon_years must be at least 1, not {self.horizon_years}"
            )
        if not self.discount_rate > -1:
            raise ValueError(
                f"discount_rate must be above -1, not {self.discount_rate}"
            )

    @property
    def years(self) -> range:
        return range(1, self.horizon_years + 1)


@dataclass(frozen=True)
class Product:
    """A product that the bank cross-sells.

    ``outcome`` is the yes/no column of the marketing export used as the model's label. It is
    either an actual campaign response or, if ``is_holding`` is set, a product ownership flag.
    In that case the model is a look-alike model, and existing holders are not eligible for offers.
    """

    key: str
    title: str
    outcome: str
    is_holding: bool

    @property
    def propensity(self) -> str:
        """Name of this product's propensity score column."""
        return f"propensity_{self.key}"


TERM_DEPOSIT = Product("term_deposit", "Term Deposit", outcome="y", is_holding=False)
HOUSING_LOAN = Product(
    "housing_loan", "Housing Loan", outcome="housing", is_holding=True
)
PERSONAL_LOAN = Product(
    "personal_loan", "Personal Loan", outcome="loan", is_holding=True
)

# This order breaks ties between offers of equal expected value.
PRODUCTS = (TERM_DEPOSIT, HOUSING_LOAN, PERSONAL_LOAN)


def get_product(key: str) -> Product:
    for product in PRODUCTS:
        if product.key == key:
            return product
    raise ValueError(f"there is no product {key!r}")


@dataclass(frozen=True)
class ProductValues:
    """Assumed lifetime margin per sale, in euros. The deposit margin grows with the balance."""

    deposit_floor: float = 300.0
    deposit_balance_share: float = 0.05
    housing_value: float = 1500.0
    personal_value: float = 800.0

    def describe(self) -> dict[str, str]:
        """Return human-readable descriptions of the assumptions for use in reports."""
        share = f"{100 * self.deposit_balance_share:g}%"
        return {
            TERM_DEPOSIT.key: f"EUR {self.deposit_floor:,.0f} plus {share} of a positive balance",
            HOUSING_LOAN.key: f"EUR {self.housing_value:,.0f} per loan",
            PERSONAL_LOAN.key: f"EUR {self.personal_value:,.0f} per loan",
            "discount": "Expected values are not reduced for the risk that a customer leaves",
        }
