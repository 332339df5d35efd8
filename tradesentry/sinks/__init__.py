"""Writers: the key-value result store, the HTTP alert endpoint, published envelopes."""
