"""Trading, price, holdings and account analytics built on the models."""
