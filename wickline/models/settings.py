"""Model training configuration."""

from __future__ import annotations

import math
from dataclasses import dataclass

from wickline.domain import LOOKBACK

_RUN_LENGTH = 256


@dataclass(frozen=True)
class TrainingSettings:
    """The parameters of a training run.

    Attributes:
        window: Number of input closes per prediction.
        horizon: Number of closes to predict.
        epochs: Maximum number of passes over the training windows.
        batch_size: Number of windows per weight update.
        val_share: Fraction of the non-test windows used for validation, which selects the best epoch.
        test_share: Fraction of all windows held out for evaluation only, taken from the end of the series.
        learning_rate: Initial learning rate for Adam.
        rate_patience: Epochs without validation loss improvement before the learning rate is halved.
        patience: Epochs without validation loss improvement before a series stops early.
        min_windows: Minimum number of windows required to train a series.
        untrained_competes: Whether randomly initialized weights can be selected as the best. Saved weights always can.
        scale_by_training: Whether to fit the scaler on training closes only, so later data cannot leak into metrics.
        block_windows: Number of windows shuffled together. A longer series is split into interleaved blocks that each
            span its whole history, and each epoch processes them in sequence.
        shard_windows: Number of windows, in whole blocks, that a task builds at a time. Does not affect the weights.
        seed: Random seed for weight initialization, window order and dropout.
        epochs_per_save: Maximum epochs between saves of a single-shard series' progress and best model, which bounds
            the work lost to an interruption. Longer series are saved every epoch. Does not affect the weights.
    """

    window: int = LOOKBACK
    horizon: int = 1
    epochs: int = 3
    batch_size: int = 64
    val_share: float = 0.15
    test_share: float = 0.15
    learning_rate: float = 0.001
    rate_patience: int = 1
    patience: int = 2
    min_windows: int = 100
    untrained_competes: bool = False
    scale_by_training: bool = False
    block_windows: int = 8_192
    shard_windows: int = 32_768
    seed: int = 0
    epochs_per_save: int = 3

    def __post_init__(self) -> None:
        size_fields = (
            "window",
            "horizon",
            "batch_size",
            "block_windows",
            "shard_windows",
        )
        for name in (
            *size_fields,
            "epochs",
            "rate_patience",
            "patience",
            "epochs_per_save",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1.")
        if not (0 < self.val_share < 1 and 0 < self.test_share < 1):
            raise ValueError("val_share and test_share must lie between 0 and 1.")

    @property
    def min_closes(self) -> int:
        """The minimum series length required to train a model."""
        return self.min_windows + self.window + self.horizon - 1

    @property
    def run_windows(self) -> int:
        """Number of consecutive windows assigned to a block, in whole batches so that at most one batch is partial."""
        return self.batch_size * math.ceil(
            min(_RUN_LENGTH, self.block_windows) / self.batch_size
        )
