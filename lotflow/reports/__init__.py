"""Read-only event reports. Lot, stage and operator keys are normalised for comparison and in the output."""
