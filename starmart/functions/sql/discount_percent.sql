/* Mean discount in percent, by integer division so that it is rounded only once. */
round(
    (((sum(discount) * 100000)::HUGEINT // count(*))::DECIMAL(30, 0)) * 0.001, 2
)::DECIMAL(20, 2)
