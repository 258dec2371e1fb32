"""Models trained on completed bookkeeping records to predict values for unlabelled ones."""
