"""Parameter sweeps, backtests and a joint search for tuning the correction settings."""
