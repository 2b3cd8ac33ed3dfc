"""Lightweight models over warehouse data. Predictive models hold out their latest data for evaluation."""
