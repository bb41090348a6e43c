/* Profit over sales in percent, by integer division so that it is rounded only once. */
round(
    (((sum(profit) * 1000000000)::HUGEINT // nullif((sum(sales) * 10000)::HUGEINT, 0))::DECIMAL(30, 0))
    * 0.001, 2
)::DECIMAL(20, 2)
