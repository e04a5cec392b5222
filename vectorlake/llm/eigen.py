"""Leading eigenpairs of a symmetric matrix that is known only by its products with blocks of vectors.

A Jacobi-Davidson iteration: Ritz pairs come from a small subspace, and each one that is not exact yet adds the solution of its
projected correction equation, found by a few steps of MINRES.  Exact pairs are locked: they leave the subspace and
everything that follows stays orthogonal to them.  All vectors of a step go into one product, since a product is one
pass over the data.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

GUARDS = 2              # further pairs that are followed, so that no larger eigenvalue is overlooked
INNER_STEPS = 6         # products for each correction equation
SUBSPACE = 96           # directions kept before the subspace shrinks to its best ones
EPS = np.finfo(float).eps

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right``, all columns side by side; the operator is symmetric."""
    beta = np.linalg.norm(right, axis=0)
    now = right / np.where(beta > 0, beta, 1)
    before, w, w_before = (np.zeros_like(right) for _ in range(3))
    found, rest = np.zeros_like(right), beta.copy()
    beta = np.zeros_like(beta)
    cos, cos_before = np.ones_like(beta), np.ones_like(beta)
    sin, sin_before = np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        after = product(now)
        alpha = (now * after).sum(axis=0)
        after = after - alpha * now - beta * before
        beta_after = np.linalg.norm(after, axis=0)
        diagonal = cos * alpha - cos_before * sin * beta
        pivot = np.hypot(diagonal, beta_after)
        safe = np.where(pivot > 0, pivot, 1)
        w, w_before = (now - (sin * alpha + cos_before * cos * beta) * w - sin_before * beta * w_before) / safe, w
        cos, cos_before, sin, sin_before = diagonal / safe, cos, beta_after / safe, sin
        found += cos * rest * w * (pivot > 0)
        rest = -sin * rest
        before, now, beta = now, after / np.where(beta_after > 0, beta_after, 1), beta_after
    return found


def _outside(block: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the (orthonormal) bases."""
    block = block / np.maximum(np.linalg.norm(block, axis=0), np.finfo(float).tiny)
    for _ in range(3):
        for basis in bases:
            block = block - basis @ (basis.T @ block)
        left, sizes, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, sizes > 1e-8]
    return block


def leading_eigenpairs(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns (``size`` pairs at most).

    A pair is exact when its residual is down to the rounding of the products.  Equal eigenvalues give any
    orthonormal vectors of their space.
    """
    count, wanted = min(count, size), min(count + GUARDS, size)
    basis = _outside(np.random.default_rng(7).normal(size=(size, min(2 * wanted, size))))
    image = product(basis)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    last = np.full(wanted, np.inf)
    while True:
        small = basis.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        scale = max(np.abs(ritz).max(initial=0), np.abs(values).max(initial=0))
        full = basis.shape[1] + locked.shape[1] == size       # nothing is left outside the subspace
        open_pairs = min(wanted - len(values), basis.shape[1])
        rest = image[:, :open_pairs] - basis[:, :open_pairs] * ritz[:open_pairs]
        rest -= locked @ (locked.T @ rest)
        errors = np.linalg.norm(rest, axis=0)
        settled = (errors <= 1e-12 * scale) & (errors > last[:open_pairs] / 2)  # no longer falls: all that is left is rounding
        exact = (errors <= 8 * EPS * scale) | settled | full
        leading = int(np.argmin(exact)) if not exact.all() else open_pairs
        if leading:
            locked = np.column_stack([locked, basis[:, :leading]])
            values = np.concatenate([values, ritz[:leading]])
            basis, image = basis[:, leading:], image[:, leading:]
            rest, ritz, errors = rest[:, leading:], ritz[leading:], errors[leading:]
            open_pairs -= leading
        guarded = errors <= 1e-4 * scale
        order = np.argsort(-values, kind="stable")[:count]
        if len(order) == count and guarded.all() and (ritz[:open_pairs] <= values[order].min(initial=np.inf)).all():
            return values[order], locked[:, order]
        last = np.concatenate([errors, np.full(wanted, np.inf)])[:wanted]
        if basis.shape[1] + 2 * open_pairs > SUBSPACE:
            basis, image = basis[:, :2 * wanted], image[:, :2 * wanted]
        target, shift = basis[:, :open_pairs], ritz[:open_pairs]

        def project(block: np.ndarray) -> np.ndarray:
            block = block - target * (target * block).sum(axis=0)
            return block - locked @ (locked.T @ block)

        steps = minres(lambda block: project(product(block) - shift * block), -project(rest), INNER_STEPS)
        fresh = _outside(np.column_stack([steps, rest]), locked, basis)
        if not fresh.shape[1]:
            fresh = _outside(np.random.default_rng(basis.shape[1]).normal(size=(size, 1)), locked, basis)
        basis, image = np.column_stack([basis, fresh]), np.column_stack([image, product(fresh)])
